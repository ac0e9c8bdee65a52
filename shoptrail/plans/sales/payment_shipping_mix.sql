SELECT payment_method, shipping_method, count(*) AS attempts,
       count(*) FILTER (response_code = 200) AS purchases,
       count(*) FILTER (response_code = 200 AND shipping_cost = 0) AS free_shipping,
       coalesce(sum(total_price) FILTER (response_code = 200), 0)::DOUBLE AS revenue,
       median(total_price::DOUBLE) FILTER (response_code = 200) AS median_order_value
FROM archive WHERE kind = 'purchase' GROUP BY ALL
