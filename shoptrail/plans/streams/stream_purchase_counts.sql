SELECT country, product_category, count(*) AS total_purchases
FROM counted_messages WHERE kind = 'purchase' GROUP BY ALL
