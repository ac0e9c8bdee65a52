SELECT user_id, count(*) AS purchases, coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       min(timestamp) AS first_purchase, max(timestamp) AS last_purchase,
       last(product_id ORDER BY timestamp, partition_id, msg_offset) AS last_product_id
FROM messages
WHERE kind = 'purchase' AND response_code = 200 AND user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id
