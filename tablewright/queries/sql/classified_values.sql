-- The class of every waiting value other than JSON null and ''.
SELECT id,
       field_key,
       CASE
           WHEN json_type IN ('array', 'object') THEN 'json'
           WHEN regexp_full_match(text_value, '-?[0-9]+') THEN 'integer'
           WHEN regexp_full_match(text_value, '[^@ ]+@[^@ ]*\.[^@ ]*') THEN 'email'
           WHEN regexp_matches(text_value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
           WHEN regexp_full_match(
               text_value,
               '(January|February|March|April|May|June|July|August|September|October|November|December)'
                   || ' [0-9]{1,2}, [0-9]{4}'
           ) THEN 'date'
           ELSE 'text'
       END AS value_class
FROM {{ waiting_fields }}
WHERE text_value <> ''
