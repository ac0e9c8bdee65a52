SELECT date_trunc('hour', timestamp) AS hour_start, country,
       count(*) FILTER (kind = 'view') AS total_views,
       count(*) FILTER (kind = 'purchase') AS total_purchases
FROM counted_messages WHERE timestamp IS NOT NULL GROUP BY ALL
