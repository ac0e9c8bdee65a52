WITH figures AS (
    SELECT *, euro_amount - euro_price * quantity AS gap,
           round(try_cast(total_amount AS DECIMAL(35, 8)), 2)
               - round(try_cast(product_price AS DECIMAL(35, 8)) * quantity, 2) AS mismatch
    FROM archive WHERE kind = 'purchase' AND response_code = 200
)
SELECT event_id,
       CASE WHEN gap IS NULL OR shipping_cost IS NULL THEN 'incomplete'
            WHEN product_price <= 0 OR quantity <= 0 THEN 'not_positive'
            WHEN mismatch <> 0 THEN 'amount_mismatch'
            WHEN gap <> 0 THEN 'rounding_gap' END AS issue,
       (CASE issue WHEN 'amount_mismatch' THEN mismatch WHEN 'rounding_gap' THEN gap END)::DOUBLE
           AS difference
FROM figures WHERE issue IS NOT NULL
