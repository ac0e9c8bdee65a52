SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS rank,
       product_id, count(*) AS views
FROM (SELECT product_id,
             time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM messages
      WHERE kind = 'view' AND response_code = 200
        AND product_id IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY window_start, product_id
QUALIFY rank <= 10
