SELECT country, product_category, count(*) AS total_views
FROM counted_messages WHERE kind = 'view' GROUP BY ALL
