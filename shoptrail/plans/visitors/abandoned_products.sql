SELECT user_id, product_id, count(DISTINCT timestamp) AS open_views,
       min(timestamp) AS first_view, max(timestamp) AS last_view
FROM (SELECT *, max(timestamp) FILTER (kind = 'purchase')
                    OVER (PARTITION BY user_id, product_id) AS last_purchase
      FROM archive
      WHERE response_code = 200 AND user_id IS NOT NULL AND product_id IS NOT NULL
        AND timestamp IS NOT NULL)
WHERE kind = 'view' AND (last_purchase IS NULL OR timestamp > last_purchase)
GROUP BY user_id, product_id HAVING open_views >= 2
