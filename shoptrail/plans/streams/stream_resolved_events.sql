SELECT kind, partition_id, msg_offset, product_category,
       round(try_cast(product_price AS DECIMAL(35, 8)) * 0.92, 2)::DOUBLE AS product_price,
       if(kind = 'purchase', total_price::DOUBLE, NULL) AS total_price,
       coalesce(city, 'Unknown') AS city, coalesce(region, 'Unknown') AS region,
       coalesce(country, 'Unknown') AS country, coalesce(loc, '0,0') AS loc,
       CASE WHEN ip IN (SELECT ip FROM ipv4_addresses UNION SELECT ip FROM ipv6_addresses)
            THEN if(min(received_at) OVER (PARTITION BY ip) < TIMESTAMP '2025-03-10', 1, 2) END AS lookup_run
FROM messages
LEFT JOIN (FROM dual_stack_places WHERE city || region || country || loc IS NOT NULL) USING (ip)
WHERE response_code = 200
