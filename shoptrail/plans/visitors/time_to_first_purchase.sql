WITH used AS (FROM counted_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
visitors AS (
    SELECT country, timestamp AS start,
           (SELECT min(p.timestamp) FROM used AS p
            WHERE p.kind = 'purchase' AND p.user_id = v.user_id AND p.timestamp >= v.timestamp) AS bought_at
    FROM (FROM used WHERE kind = 'view'
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id) = 1) AS v
),
durations AS (
    SELECT country, count(bought_at) AS converted, count(*) - converted AS censored,
           (date_sub('second', start, coalesce(bought_at, (SELECT max(timestamp) FROM used)))
               // 86400)::INTEGER AS days
    FROM visitors GROUP BY country, days
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY country ORDER BY days) AS not_yet_bought
FROM (SELECT country, days,
             sum(converted + censored) OVER (PARTITION BY country ORDER BY days DESC)::BIGINT AS at_risk,
             converted, censored
      FROM durations)
