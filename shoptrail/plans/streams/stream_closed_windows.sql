-- A backlog is one batch, so no message is overdue.
WITH views AS (
    SELECT * FROM messages WHERE kind = 'view' AND response_code = 200 AND timestamp IS NOT NULL
)
SELECT date_trunc('hour', timestamp) AS window_start, product_category, count(*) AS total_views
FROM views
WHERE date_trunc('hour', timestamp) + INTERVAL 3 HOUR <= (SELECT max(timestamp) FROM views)
GROUP BY ALL
