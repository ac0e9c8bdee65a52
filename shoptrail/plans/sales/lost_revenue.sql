SELECT response_code, product_category, count(*) AS failures,
       count(*) FILTER (retried) AS recovered,
       coalesce(sum(total_price) FILTER (NOT retried), 0)::DOUBLE AS lost_revenue
FROM (SELECT *, EXISTS (
          SELECT 1 FROM archive AS s
          WHERE s.kind = 'purchase' AND s.response_code = 200
            AND s.user_id = f.user_id AND s.product_id = f.product_id
            AND s.timestamp BETWEEN f.timestamp AND f.timestamp + INTERVAL 1800 SECOND) AS retried
      FROM archive AS f WHERE kind = 'purchase' AND response_code IS DISTINCT FROM 200)
GROUP BY ALL
