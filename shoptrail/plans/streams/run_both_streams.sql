SELECT country, product_category,
       count(*) FILTER (kind = 'view') AS total_views,
       count(*) FILTER (kind = 'purchase') AS total_purchases
FROM counted_messages GROUP BY ALL
