SELECT country, product_category,
       coalesce(sum(total) FILTER (kind = 'view'), 0)::BIGINT AS total_views,
       coalesce(sum(total) FILTER (kind = 'purchase'), 0)::BIGINT AS total_purchases
FROM (SELECT kind, country, product_category, total FROM stored_counts
      UNION ALL SELECT kind, country, product_category, 1 FROM counted_messages)
GROUP BY ALL
