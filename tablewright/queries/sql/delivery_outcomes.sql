WITH marked AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(delivered_at))) AS hour_start,
           outcome,
           outcome <> 'invalid' AND message_id <> '' AS is_matchable,
           row_number() OVER (PARTITION BY is_matchable, message_id ORDER BY delivery_id) AS attempt
    FROM {{ decoded_deliveries }}
)
SELECT hour_start, outcome, count(*) AS deliveries, count(*) FILTER (is_matchable AND attempt > 1) AS redeliveries
FROM marked
GROUP BY hour_start, outcome
