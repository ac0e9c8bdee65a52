SELECT outcome,
       CASE WHEN outcome = 'unmapped' THEN regexp_extract(ip, '^\d+\.\d+') || '.0.0/16' END AS network,
       count(*) AS views, count(DISTINCT ip) AS addresses,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT ip, CASE WHEN coalesce(ip, '') = '' THEN 'missing'
                      WHEN ip_number IS NULL THEN 'not_ipv4'
                      WHEN found THEN 'located' ELSE 'unmapped' END AS outcome
      FROM counted_events LEFT JOIN ipv4_addresses USING (ip) WHERE kind = 'view')
GROUP BY 1, 2
