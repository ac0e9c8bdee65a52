WITH steps AS (
    SELECT product_id, lead(product_id) OVER visit AS next_product_id,
           epoch(lead(timestamp) OVER visit - timestamp) AS seconds
    FROM archive
    WHERE kind = 'view' AND response_code = 200 AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND timestamp IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY timestamp, event_id)
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, next_product_id))::INT
           AS rank,
       next_product_id, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM steps WHERE seconds < 1800 AND next_product_id <> product_id
GROUP BY product_id, next_product_id
QUALIFY rank <= 5
