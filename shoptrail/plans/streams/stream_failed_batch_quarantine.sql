SELECT country, product_category,
       count(*) FILTER (received_at::DATE <> DATE '2025-03-08') AS counted_purchases,
       count(*) FILTER (received_at::DATE = DATE '2025-03-08') AS recovered_purchases
FROM counted_messages WHERE kind = 'purchase' GROUP BY ALL
