SELECT kind, date_trunc('hour', timestamp) AS hour_start, count(*) AS requests,
       count(*) FILTER (response_code <> 200) AS failures,
       count(*) FILTER (response_code BETWEEN 500 AND 599) AS server_errors,
       failures / requests AS failure_rate, failures >= 5 AND failures * 5 > requests AS alert
FROM messages WHERE response_code IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
