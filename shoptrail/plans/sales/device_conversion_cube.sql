SELECT grouping(device_type, os, browser)::INT AS rolled_up, device_type, os, browser,
       count(*) FILTER (kind = 'view' AND response_code = 200) AS total_views,
       count(*) FILTER (kind = 'purchase' AND response_code = 200) AS total_purchases,
       count(*) FILTER (response_code IS DISTINCT FROM 200) AS failed_requests,
       total_purchases / nullif(total_views, 0) AS conversion,
       failed_requests / count(*) AS failure_rate
FROM archive GROUP BY CUBE (device_type, os, browser) HAVING count(*) > 0
