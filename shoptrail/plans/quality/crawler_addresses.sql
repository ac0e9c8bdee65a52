SELECT ip, max(in_span) AS peak_requests, count(*) AS requests,
       count(*) FILTER (response_code = 200) AS counted_views, count(DISTINCT user_id) AS visitors
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(timestamp)
                               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span
      FROM view_events WHERE ip IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY ip HAVING max(in_span) >= 30
