SELECT product_category, coalesce(sum(total) FILTER (kind = 'view'), 0)::BIGINT AS total_views,
       coalesce(sum(total) FILTER (kind = 'purchase'), 0)::BIGINT AS total_purchases
FROM stored_counts GROUP BY ALL
