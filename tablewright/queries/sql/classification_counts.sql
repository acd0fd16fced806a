SELECT verdict,
       reason,
       count(id) AS row_count,
       CAST(sum(count(id)) OVER () AS BIGINT) AS total_rows,
       row_count / nullif(total_rows, 0) AS share,
       min(id) AS example_id
FROM (VALUES ('accepted', 'ok'), ('rejected', 'unrouted'), ('rejected', 'cast_failed')) AS reasons (verdict, reason)
LEFT JOIN {{ row_verdicts }} USING (verdict, reason)
GROUP BY verdict, reason
