SELECT product_id, count(*) AS views, count(*) FILTER (is_entry) AS entries,
       count(*) FILTER (is_exit) AS exits, count(*) FILTER (is_entry AND is_exit) AS bounces,
       bounces / nullif(entries, 0) AS bounce_rate
FROM (SELECT product_id,
             coalesce(epoch(timestamp - lag(timestamp) OVER visit) >= 1800, true) AS is_entry,
             coalesce(epoch(lead(timestamp) OVER visit - timestamp) >= 1800, true) AS is_exit
      FROM archive
      WHERE kind = 'view' AND response_code = 200
        AND user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
      WINDOW visit AS (PARTITION BY user_id ORDER BY timestamp, event_id))
GROUP BY product_id
