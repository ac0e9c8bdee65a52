SELECT kind, wait_minutes,
       count(*) FILTER (
           received_at > date_trunc('hour', timestamp) + to_minutes(60 + wait_minutes)) AS missed,
       count(*) AS messages, 100 * missed / count(*) AS missed_pct
FROM (SELECT *, unnest([0, 1, 10, 60, 120, 360, 1440, 5760]) AS wait_minutes FROM messages)
WHERE response_code = 200 AND timestamp IS NOT NULL
GROUP BY kind, wait_minutes
