WITH cuts AS (
    SELECT DISTINCT
        least(greatest(unnest([ip_start, least(ip_end, 4294967295) + 1]), 0), 4294967296) AS cut
    FROM ip_ranges
), owners AS (
    SELECT cut, arg_min(country, range_id) AS country
    FROM cuts JOIN network_ranges ON network = cut >> 16 AND cut BETWEEN ip_start AND ip_end
    GROUP BY cut
), changes AS (
    SELECT cut, country FROM cuts LEFT JOIN owners USING (cut)
    QUALIFY country IS DISTINCT FROM lag(country) OVER (ORDER BY cut)
)
SELECT cut AS ip_start, lead(cut) OVER (ORDER BY cut) - 1 AS ip_end, country
FROM changes QUALIFY country IS NOT NULL
