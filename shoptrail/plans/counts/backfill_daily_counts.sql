SELECT timestamp::DATE AS event_date, country, product_category,
       count(*) FILTER (kind = 'view') AS total_views,
       count(*) FILTER (kind = 'purchase') AS total_purchases
FROM counted_events GROUP BY ALL
