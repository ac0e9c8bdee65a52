SELECT country, product_category, n AS total_purchases,
       100 * n / nullif(sum(n) OVER (PARTITION BY country), 0) AS pct,
       100 * n / nullif(sum(n) OVER (PARTITION BY product_category), 0) AS pct_of_category,
       100 * n / nullif(sum(n) OVER (), 0) AS pct_of_all
FROM (SELECT country, product_category, sum(total_purchases)::BIGINT AS n
      FROM stored_purchase_counts GROUP BY ALL)
