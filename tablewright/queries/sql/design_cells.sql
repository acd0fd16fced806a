-- For buffer rows of any status: what each column of the hand-written design finds, in the tables a row belongs to.
WITH offers AS (
    SELECT *
    FROM (
        SELECT *, unnest(source_keys) AS field_key, generate_subscripts(source_keys, 1) AS preference
        FROM spec_columns
    )
    JOIN {{ buffer_fields }} USING (field_key)
), required AS (
    SELECT entity, count(*) FILTER (is_required) AS required_columns
    FROM spec_columns
    GROUP BY entity
), found AS (
    SELECT *
    FROM offers
    WHERE column_type = 'json' OR text_value <> ''
    QUALIFY row_number() OVER (PARTITION BY id, entity, column_name ORDER BY preference) = 1
)
SELECT id,
       status,
       entity,
       column_name,
       CASE column_type WHEN 'json' THEN NULL WHEN 'integer' THEN CAST(int_value AS VARCHAR) ELSE text_value END
           AS cell_text,
       IF(column_type = 'json', json_value, NULL) AS cell_json,
       bool_or(column_type = 'integer' AND is_bad_integer) OVER (PARTITION BY id, entity) AS is_quarantined
FROM found
JOIN required USING (entity)
SEMI JOIN (SELECT id, entity FROM offers WHERE is_selector) USING (id, entity)
QUALIFY count(*) FILTER (is_required) OVER (PARTITION BY id, entity) = required_columns
