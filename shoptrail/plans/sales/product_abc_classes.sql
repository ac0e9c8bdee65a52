WITH ranked AS (
    SELECT product_id, sum(euro_amount) AS exact, row_number() OVER best_first AS rank,
           sum(exact) OVER best_first AS running, sum(exact) OVER () AS total
    FROM archive WHERE kind = 'purchase' AND response_code = 200 AND product_id IS NOT NULL
    GROUP BY product_id HAVING exact > 0
    WINDOW best_first AS (ORDER BY sum(euro_amount) DESC, product_id)
)
SELECT product_id, rank, exact::DOUBLE AS revenue,
       running::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN running - exact < 0.8 * total THEN 'A'
            WHEN running - exact < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
