WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, product_category, count(DISTINCT user_id) OVER () AS baskets
    FROM purchase_events
    WHERE response_code = 200 AND user_id IS NOT NULL AND product_category IS NOT NULL
), holders AS (
    SELECT DISTINCT user_id, []::VARCHAR[] AS categories, baskets, baskets AS buyers FROM bought
    UNION ALL
    SELECT h.user_id, list_append(h.categories, b.product_category), h.baskets,
           count(*) OVER (PARTITION BY h.categories, b.product_category) AS holding
    FROM holders AS h JOIN bought AS b ON b.user_id = h.user_id
    WHERE len(h.categories) = 0 OR b.product_category > h.categories[-1]
    QUALIFY holding >= 3 AND holding * 100 >= h.baskets
)
SELECT DISTINCT categories, len(categories)::INT AS set_size, buyers, buyers / baskets AS support
FROM holders WHERE len(categories) > 0
