WITH bought AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM purchase_events WHERE response_code = 200 AND user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
