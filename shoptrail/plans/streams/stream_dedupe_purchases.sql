SELECT country, product_category, count(*) AS total_purchases,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT value, country, product_category, total_price
      FROM counted_messages WHERE kind = 'purchase')
GROUP BY ALL
