SELECT kind, received_at::DATE AS received_date, count(*) AS messages,
       count(*) FILTER (timestamp IS NULL) AS untimed, count(*) FILTER (delay > 600) AS late,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (timestamp < newest) AS out_of_order,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay,
             max(timestamp) OVER (PARTITION BY kind, partition_id ORDER BY msg_offset) AS newest
      FROM messages)
GROUP BY ALL
