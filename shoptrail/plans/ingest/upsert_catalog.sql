WITH winners AS (
    SELECT * FROM delivered_products WHERE sku IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY delivered_at DESC, file_id DESC, line_no) = 1
)
SELECT w.sku, w.name, w.price, w.terms, w.currency, w.section,
       CASE WHEN p.sku IS NULL THEN 'inserted'
            WHEN (w.name, w.price, w.terms, w.currency, w.section)
                 IS DISTINCT FROM (p.name, p.price, p.terms, p.currency, p.section) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM winners AS w LEFT JOIN products AS p ON p.sku = w.sku
UNION ALL
SELECT sku, name, price, terms, currency, section, 'unchanged'
FROM products WHERE sku NOT IN (SELECT sku FROM winners)
