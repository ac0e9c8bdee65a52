WITH entries AS (
    SELECT user_id, product_category, min(timestamp) AS entry
    FROM archive
    WHERE kind = 'view' AND response_code = 200 AND user_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), visitors AS (
    SELECT e.user_id, e.product_category, count(p.event_id) AS attempts,
           count(DISTINCT p.timestamp::DATE) FILTER (p.response_code = 200) AS buying_days
    FROM entries AS e LEFT JOIN (FROM archive WHERE kind = 'purchase') AS p
      ON p.user_id = e.user_id AND p.product_category IS NOT DISTINCT FROM e.product_category
     AND p.timestamp >= e.entry
    GROUP BY ALL
)
SELECT product_category, count(*) AS viewers, count(*) FILTER (attempts > 0) AS attempters,
       count(*) FILTER (buying_days > 0) AS buyers, count(*) FILTER (buying_days > 1) AS repeat_buyers
FROM visitors GROUP BY ALL
