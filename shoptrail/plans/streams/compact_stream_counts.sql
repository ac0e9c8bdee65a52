WITH counts AS (
    SELECT delivery, phase, country, product_category,
           count(*) FILTER (kind = 'view') AS views, count(*) FILTER (kind = 'purchase') AS purchases
    FROM counted_messages, (VALUES ('before'), ('after')) AS phases (phase),
         (VALUES (1, TIMESTAMP '2025-03-08'), (2, TIMESTAMP '2025-03-13'), (3, TIMESTAMP 'infinity'))
             AS deliveries (delivery, until)
    WHERE received_at < until GROUP BY ALL
)
SELECT delivery, phase, 'country' AS report, country, NULL AS product_category,
       sum(views)::BIGINT AS total_views, sum(purchases)::BIGINT AS total_purchases, NULL::DOUBLE AS pct
FROM counts GROUP BY delivery, phase, country
UNION ALL
SELECT delivery, phase, 'category', NULL, product_category, sum(views)::BIGINT, sum(purchases)::BIGINT, NULL
FROM counts GROUP BY delivery, phase, product_category
UNION ALL
SELECT delivery, phase, 'share', country, product_category, NULL, purchases,
       100 * purchases / sum(purchases) OVER (PARTITION BY delivery, phase, country)
FROM counts WHERE purchases > 0
