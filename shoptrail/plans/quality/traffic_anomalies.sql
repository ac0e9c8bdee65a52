WITH counts AS (
    SELECT country, date_trunc('hour', timestamp) AS hour_start, count(*) AS views
    FROM counted_events WHERE kind = 'view' AND timestamp IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT country, unnest((SELECT list(DISTINCT hour_start) FROM counts)) AS hour_start
    FROM (SELECT DISTINCT country FROM counts)
), centred AS (
    SELECT country, hour_start, strftime(hour_start, '%w %H') AS slot, coalesce(views, 0) AS views,
           median(coalesce(views, 0)) OVER (PARTITION BY country, slot) AS expected
    FROM grid LEFT JOIN counts USING (country, hour_start)
)
SELECT country, hour_start, views, expected,
       median(abs(views - expected)) OVER (PARTITION BY country, slot) AS spread
FROM centred QUALIFY abs(views - expected) > 5 * greatest(spread, 1)
