WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS gap
    FROM messages
    WHERE kind = 'view' AND response_code = 200 AND user_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (epoch(gap) >= 1800)
                  OVER (PARTITION BY user_id ORDER BY timestamp) AS session
    FROM gaps
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS views
FROM numbered GROUP BY user_id, session
