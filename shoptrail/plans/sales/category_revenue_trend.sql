WITH days AS (
    SELECT product_section, product_category, timestamp::DATE AS event_date, count(*) AS purchases,
           coalesce(sum(total_price), 0) AS exact
    FROM archive WHERE kind = 'purchase' AND response_code = 200 AND timestamp IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT d.*, sum(o.exact) FILTER (d.event_date - o.event_date < 7) AS this_week,
           sum(o.exact) FILTER (d.event_date - o.event_date >= 7) AS last_week
    FROM days AS d JOIN days AS o
      ON o.product_section IS NOT DISTINCT FROM d.product_section
     AND o.product_category IS NOT DISTINCT FROM d.product_category
     AND d.event_date - o.event_date BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT product_section, product_category, event_date, purchases, exact::DOUBLE AS revenue,
       this_week::DOUBLE AS revenue_7d,
       CASE WHEN last_week > 0 THEN this_week::DOUBLE / last_week::DOUBLE END AS growth
FROM weeks
