SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY exact DESC, product_id))::INT AS rank,
       product_id, purchases, units, exact::DOUBLE AS revenue
FROM (SELECT country, product_id, count(*) AS purchases, coalesce(sum(quantity), 0)::BIGINT AS units,
             coalesce(sum(euro_amount), 0) AS exact
      FROM counted_events WHERE kind = 'purchase' AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
