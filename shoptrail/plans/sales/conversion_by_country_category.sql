SELECT country, product_category,
       count(*) FILTER (kind = 'view') AS total_views,
       count(*) FILTER (kind = 'purchase') AS total_purchases,
       total_purchases / nullif(total_views, 0) AS conversion,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue, avg(total_price)::DOUBLE AS avg_order_value
FROM counted_events GROUP BY 1, 2
