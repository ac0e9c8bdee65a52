SELECT product_category,
       first(product_category) OVER (
           PARTITION BY lower(nfc_normalize(trim(regexp_replace(product_category, '[\s\pZ]+', ' ', 'g'))))
           ORDER BY sum(total) DESC, product_category) AS usual_spelling,
       coalesce(sum(total) FILTER (kind = 'view'), 0)::BIGINT AS total_views,
       coalesce(sum(total) FILTER (kind = 'purchase'), 0)::BIGINT AS total_purchases
FROM stored_counts
GROUP BY product_category
QUALIFY product_category <> usual_spelling
