WITH days AS (
    SELECT id,
           CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS arrival_day,
           count(*) OVER (PARTITION BY arrival_day) AS day_rows
    FROM {{ buffer_rows }}
    WHERE received_at IS NOT NULL AND json_type(payload) = 'OBJECT'
), types AS (
    SELECT arrival_day, day_rows, field_key, json_type, count(*) AS n
    FROM days
    JOIN {{ buffer_fields }} USING (id)
    GROUP BY ALL
), daily AS (
    SELECT arrival_day,
           day_rows,
           field_key,
           CAST(sum(n) AS BIGINT) AS row_count,
           first(json_type ORDER BY n DESC, json_type) AS main_type
    FROM types
    GROUP BY ALL
)
SELECT arrival_day,
       field_key,
       row_count,
       row_count / day_rows AS share,
       row_number() OVER by_day = 1 AS is_new,
       main_type,
       main_type <> lag(main_type, 1, main_type) OVER by_day AS type_changed
FROM daily
WINDOW by_day AS (PARTITION BY field_key ORDER BY arrival_day)
