WITH buyers AS (
    SELECT user_id, (max(max(timestamp::DATE)) OVER () - max(timestamp::DATE))::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(total_price), 0) AS exact, count(*) OVER () AS n
    FROM archive
    WHERE kind = 'purchase' AND response_code = 200 AND user_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, recency_days, frequency, exact::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY exact) - 1) // n)::INT AS m_score
FROM buyers
