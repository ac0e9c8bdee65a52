WITH checked AS (
    SELECT *, CASE WHEN least(ip_start, ip_end) < 0 OR greatest(ip_start, ip_end) > 4294967295
                   THEN 'out_of_bounds' WHEN ip_start > ip_end THEN 'inverted' END AS problem
    FROM ip_ranges
), sound AS (
    SELECT * FROM network_ranges SEMI JOIN (FROM checked WHERE problem IS NULL) USING (range_id)
)
SELECT a.range_id, 'overlap' AS problem, count(DISTINCT b.range_id) AS overlapping_ranges,
       min(b.range_id) AS first_other_id, bool_or(a.country <> b.country) AS country_conflict
FROM sound AS a JOIN sound AS b USING (network)
WHERE a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end AND a.range_id <> b.range_id
GROUP BY a.range_id
UNION ALL
SELECT range_id, problem, 0, NULL, false FROM checked WHERE problem IS NOT NULL
