WITH shown AS (
    SELECT *, product_price IS DISTINCT FROM
              lag(product_price) OVER (PARTITION BY product_id ORDER BY timestamp, event_id) AS changed
    FROM archive
    WHERE kind = 'view' AND response_code = 200 AND product_id IS NOT NULL AND timestamp IS NOT NULL
      AND isfinite(product_price) AND product_price > 0
), numbered AS (
    SELECT *, count(*) FILTER (changed)
                  OVER (PARTITION BY product_id ORDER BY timestamp, event_id) AS version
    FROM shown
)
SELECT product_id, version, product_price, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       count(*) AS views
FROM numbered GROUP BY product_id, version, product_price
