SELECT CASE grouping(country, region, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, region, city, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM counted_events WHERE kind = 'purchase'
GROUP BY ROLLUP (country, region, city) HAVING count(*) > 0
