WITH activity AS (
    SELECT user_id, kind, date_trunc('week', timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM archive WHERE response_code = 200 AND user_id IS NOT NULL AND timestamp IS NOT NULL
), sizes AS (
    SELECT cohort_week, count(DISTINCT user_id) AS size FROM activity GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT user_id) AS active_visitors,
       count(DISTINCT user_id) FILTER (kind = 'purchase') AS buyers,
       active_visitors / any_value(size) AS retention
FROM activity JOIN sizes USING (cohort_week) GROUP BY 1, 2
