SELECT product_id,
       CASE WHEN NOT listed THEN 'not_in_catalog' WHEN purchases > 0 THEN 'sold'
            WHEN views > 0 THEN 'viewed_only' ELSE 'no_traffic' END AS status,
       views, purchases, CASE WHEN listed THEN misfiled END AS category_mismatches
FROM (SELECT coalesce(product_id, sku) AS product_id, sku IS NOT NULL AS listed,
             count(*) FILTER (kind = 'view') AS views,
             count(*) FILTER (kind = 'purchase') AS purchases,
             count(*) FILTER (kind = 'view' AND product_category IS DISTINCT FROM terms) AS misfiled
      FROM (FROM archive WHERE response_code = 200 AND product_id IS NOT NULL)
      FULL JOIN products ON sku = product_id
      GROUP BY 1, 2)
