WITH counts AS (
    SELECT coalesce(country, 'Unknown') AS country, product_category,
           count(*) FILTER (event = 'view') AS views,
           count(*) FILTER (event = 'purchase') AS purchases
    FROM logged_events LEFT JOIN places USING (ip)
    WHERE response_code = 200 GROUP BY ALL
)
SELECT 'country' AS report, country, NULL AS product_category, sum(views)::BIGINT AS total_views,
       sum(purchases)::BIGINT AS total_purchases, NULL::DOUBLE AS pct
FROM counts GROUP BY country
UNION ALL
SELECT 'category', NULL, product_category, sum(views)::BIGINT, sum(purchases)::BIGINT, NULL
FROM counts GROUP BY product_category
UNION ALL
SELECT 'share', country, product_category, NULL, purchases,
       100 * purchases / sum(purchases) OVER (PARTITION BY country)
FROM counts WHERE purchases > 0
