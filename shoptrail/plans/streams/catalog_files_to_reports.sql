WITH priced_hits AS (
    SELECT hit_id, ip, price, terms AS product_category
    FROM (SELECT DISTINCT hit_id, ip, product_id, timestamp FROM page_hits)
    LEFT JOIN (FROM delivered_products WHERE price IS NOT NULL)
        ON sku = product_id AND delivered_at <= timestamp
    QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY delivered_at DESC, file_id DESC, line_no) = 1
),
counts AS (
    SELECT coalesce(country, 'Unknown') AS country, product_category,
           count(*) FILTER (is_view) AS views, count(*) - views AS purchases,
           coalesce(sum(round(try_cast(price AS DECIMAL(20, 8)) * quantity * 0.92, 2)), 0) AS revenue
    FROM (SELECT true AS is_view, hit_id, NULL AS quantity, response_code FROM page_hits
          UNION ALL SELECT false, hit_id, quantity, response_code FROM checkouts)
    LEFT JOIN priced_hits USING (hit_id) LEFT JOIN dual_stack_places USING (ip)
    WHERE response_code = 200 GROUP BY 1, 2
)
SELECT 'country' AS report, country, NULL AS product_category, sum(views)::BIGINT AS total_views,
       sum(purchases)::BIGINT AS total_purchases, NULL::DOUBLE AS pct, sum(revenue)::DOUBLE AS revenue
FROM counts GROUP BY country
UNION ALL
SELECT 'category', NULL, product_category, sum(views)::BIGINT, sum(purchases)::BIGINT, NULL,
       sum(revenue)::DOUBLE
FROM counts GROUP BY product_category
UNION ALL
SELECT 'share', country, product_category, NULL, purchases,
       100 * purchases / sum(purchases) OVER (PARTITION BY country), revenue::DOUBLE
FROM counts WHERE purchases > 0
