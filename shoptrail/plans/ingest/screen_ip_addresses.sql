SELECT event_id, v4.ip IS NOT NULL OR v6.ip IS NOT NULL AS ip_valid,
       CASE WHEN v4.ip IS NOT NULL THEN 4 WHEN v6.ip IS NOT NULL THEN 6 END AS ip_version, ip_number
FROM view_events AS e
LEFT JOIN ipv4_addresses AS v4 ON v4.ip = e.ip
LEFT JOIN ipv6_addresses AS v6 ON v6.ip = e.ip
