-- Tables that the jobs' SQL statements share. All times are naive UTC.
WITH RECURSIVE
message_texts AS (
    SELECT kind, partition_id, msg_offset, timezone('UTC', received_at) AS received_at, value,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS body
    FROM (SELECT *, try(decode(value)) AS text
          FROM (SELECT 'view' AS kind, * FROM view_messages
                UNION ALL BY NAME SELECT 'purchase' AS kind, * FROM purchase_messages))
),
-- Each message's members, sorted into maps by the kind of field that they can fill.
message_members AS (
    SELECT kind, partition_id, msg_offset,
           map_from_entries(list((key, member ->> '$'))
               FILTER (type IN ('VARCHAR', 'BIGINT', 'UBIGINT'))) AS texts,
           map_from_entries(list((key, try_cast(member ->> '$' AS DOUBLE)))
               FILTER (type IN ('DOUBLE', 'BIGINT', 'UBIGINT'))) AS numbers,
           map_from_entries(list((key, try_cast(member ->> '$' AS INTEGER)))
               FILTER (type IN ('BIGINT', 'UBIGINT'))) AS integers
    FROM (SELECT kind, partition_id, msg_offset, m.key, m.value AS member, m.type
          FROM message_texts, json_each(body) AS m)
    GROUP BY ALL
),
messages AS (
    SELECT kind, partition_id, msg_offset, received_at, value, body,
           try_strptime(texts['timestamp'], '%Y-%m-%d %H:%M:%S') AS timestamp,
           texts['event'] AS event, texts['ip'] AS ip, texts['user_id'] AS user_id,
           texts['product_id'] AS product_id, texts['product_name'] AS product_name,
           numbers['product_price'] AS product_price,
           texts['product_category'] AS product_category, texts['currency'] AS currency,
           texts['product_section'] AS product_section, integers['quantity'] AS quantity,
           integers['response_code'] AS response_code, texts['device_type'] AS device_type,
           texts['os'] AS os, texts['browser'] AS browser,
           texts['payment_method'] AS payment_method, numbers['total_amount'] AS total_amount,
           texts['shipping_method'] AS shipping_method, integers['shipping_cost'] AS shipping_cost,
           round(try_cast(total_amount AS DECIMAL(35, 8)) * 0.92, 2)
               + round(shipping_cost * 0.92, 2) AS total_price
    FROM message_texts LEFT JOIN message_members USING (kind, partition_id, msg_offset)
),
archive AS (
    SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp),
           round(try_cast(product_price AS DECIMAL(35, 8)) * 0.92, 2) AS euro_price,
           round(try_cast(total_amount AS DECIMAL(35, 8)) * 0.92, 2) AS euro_amount,
           round(shipping_cost * 0.92, 2) AS euro_shipping,
           euro_amount + euro_shipping AS total_price
    FROM (SELECT 'view' AS kind, * FROM view_events
          UNION ALL BY NAME SELECT 'purchase' AS kind, * FROM purchase_events)
),
products AS (
    SELECT * FROM product_catalog WHERE sku IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY sku)
),
complete_hits AS (
    SELECT h.* REPLACE (timezone('UTC', h.timestamp) AS timestamp), p.name AS product_name,
           p.price AS product_price, p.terms AS product_category, p.currency,
           p.section AS product_section
    FROM page_hits AS h LEFT JOIN products AS p ON p.sku = h.product_id
),
complete_checkouts AS (
    SELECT c.* REPLACE (timezone('UTC', c.timestamp) AS timestamp),
           h.* EXCLUDE (hit_id, timestamp, response_code), h.hit_id IS NOT NULL AS view_found,
           h.product_price * c.quantity AS total_amount
    FROM checkouts AS c LEFT JOIN (SELECT DISTINCT * FROM complete_hits) AS h ON h.hit_id = c.hit_id
),
logged_events AS (
    SELECT 'view' AS event, * FROM complete_hits
    UNION ALL BY NAME SELECT 'purchase' AS event, * FROM complete_checkouts
),
seen_addresses AS (
    SELECT ip FROM archive UNION SELECT ip FROM messages UNION SELECT ip FROM page_hits
),
ipv4_addresses AS (
    SELECT ip, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS ip_number
    FROM (SELECT ip, [try_cast(part AS UTINYINT)::BIGINT FOR part IN string_split(ip, '.')] AS octets
          FROM seen_addresses)
    WHERE list_count(octets) = 4 AND array_to_string(octets, '.') = ip
),
ipv6_groups AS (
    SELECT ip, regexp_extract(ip, '^([^%]*)(%[^%/]+)?$', 1) AS bare,
           [try_cast(part AS UTINYINT) FOR part IN string_split(split_part(bare, ':', -1), '.')] AS tail,
           CASE WHEN list_count(tail) = 4 AND array_to_string(tail, '.') = split_part(bare, ':', -1)
                THEN regexp_replace(bare, '[^:]*$', '')
                     || printf('%02x%02x:%02x%02x', tail[1], tail[2], tail[3], tail[4])
                ELSE bare END AS in_hex
    FROM (FROM seen_addresses UNION SELECT unnest([first_ip, last_ip]) FROM ip6_ranges)
),
ipv6_addresses AS (
    SELECT ip, array_to_string([lpad(lower(part), 4, '0') FOR part IN
               halves[1] || repeat(['0'], greatest(0, 8 - given)) || coalesce(halves[2], [])], '') AS digits
    FROM (SELECT ip, [if(half = '', [], string_split(half, ':'))
                      FOR half IN string_split(in_hex, '::')] AS halves,
                 len(flatten(halves)) AS given
          FROM ipv6_groups)
    WHERE (len(halves) = 1 AND given = 8 OR len(halves) = 2 AND given < 8)
      AND len([1 FOR part IN flatten(halves) IF regexp_full_match(part, '[0-9A-Fa-f]{1,4}')]) = given
),
-- Each range once for every /16 network it touches, which gives range joins an equality.
network_ranges AS (
    SELECT *, unnest(range(greatest(ip_start, 0) >> 16, (least(ip_end, 4294967295) >> 16) + 1)) AS network
    FROM ip_ranges
),
places AS (
    SELECT ip, city, region, country, loc,
           regexp_full_match(loc, '[+-]?(\d+\.?\d*|\.\d+),[+-]?(\d+\.?\d*|\.\d+)')
               AND abs(try_cast(split_part(loc, ',', 1) AS DOUBLE)) <= 90
               AND abs(try_cast(split_part(loc, ',', 2) AS DOUBLE)) <= 180 AS usable
    FROM ipv4_addresses
    JOIN network_ranges ON network = ip_number >> 16 AND ip_number BETWEEN ip_start AND ip_end
    QUALIFY range_id = min(range_id) OVER (PARTITION BY ip)
),
dual_stack_places AS (
    SELECT ip, city, region, country, loc FROM places
    UNION ALL
    SELECT a.ip, city, region, country, loc
    FROM ip6_ranges
    JOIN ipv6_addresses AS low ON low.ip = first_ip
    JOIN ipv6_addresses AS high ON high.ip = last_ip
    JOIN ipv6_addresses AS a ON a.digits BETWEEN low.digits AND high.digits
    QUALIFY range_id = min(range_id) OVER (PARTITION BY a.ip)
),
-- The successful archived events, and the successful messages, each with its place.
counted_events AS (
    SELECT e.*, p.ip IS NOT NULL AS found, if(found, city, 'Unknown') AS city,
           if(found, region, 'Unknown') AS region, if(found, country, 'Unknown') AS country,
           if(found, p.loc, '0,0') AS loc,
           CASE WHEN usable THEN split_part(p.loc, ',', 1)::DOUBLE END AS lat,
           CASE WHEN usable THEN split_part(p.loc, ',', 2)::DOUBLE END AS lon
    FROM archive AS e LEFT JOIN places AS p ON p.ip = e.ip
    WHERE response_code = 200
),
counted_messages AS (
    SELECT m.*, p.ip IS NOT NULL AS found, if(found, city, 'Unknown') AS city,
           if(found, region, 'Unknown') AS region, if(found, country, 'Unknown') AS country,
           if(found, loc, '0,0') AS loc
    FROM messages AS m LEFT JOIN places AS p ON p.ip = m.ip
    WHERE response_code = 200
),
stored_counts AS (
    SELECT 'view' AS kind, batch_id, country, product_category, total_views AS total
    FROM stored_view_counts
    UNION ALL
    SELECT 'purchase', batch_id, country, product_category, total_purchases
    FROM stored_purchase_counts
),
catalog_cells AS (
    SELECT *, [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM catalog_lines
),
delivered_products AS (
    SELECT l.file_id, l.line_no, l.delivered_at,
           l.cells[list_position(h.cells, 'sku')] AS sku,
           l.cells[list_position(h.cells, 'name')] AS name,
           try_cast(regexp_extract(l.cells[list_position(h.cells, 'price')],
                                   '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS price,
           l.cells[list_position(h.cells, 'terms')] AS terms,
           l.cells[list_position(h.cells, 'currency')] AS currency,
           l.cells[list_position(h.cells, 'section')] AS section
    FROM catalog_cells AS l JOIN catalog_cells AS h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no <> 1 AND l.line <> ''
)
