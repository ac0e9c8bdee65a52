WITH points AS (
    SELECT product_category, product_id, product_price, count(*) FILTER (kind = 'view') AS weight,
           count(*) FILTER (kind = 'purchase') / weight AS y
    FROM archive
    WHERE response_code = 200 AND product_id IS NOT NULL AND product_category IS NOT NULL
      AND isfinite(product_price) AND product_price > 0
    GROUP BY 1, 2, 3 HAVING weight > 0
), centred AS (
    SELECT *, ln(product_price)
              - sum(weight * ln(product_price)) OVER product / sum(weight) OVER product AS x
    FROM points
    WINDOW product AS (PARTITION BY product_category, product_id)
    QUALIFY count(*) OVER product >= 2
)
SELECT product_category, products, views, if(abs(fitted) < 1e-9, 0, fitted) AS slope
FROM (SELECT product_category, count(DISTINCT product_id) AS products, sum(weight)::BIGINT AS views,
             sum(weight * x * y) / sum(weight * x * x) AS fitted
      FROM centred GROUP BY ALL)
