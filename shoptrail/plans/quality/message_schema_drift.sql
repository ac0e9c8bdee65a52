SELECT kind, m.key AS field,
       CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
                   WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                   ELSE lower(m.type) END AS json_type,
       count(*) AS messages,
       field IN ('timestamp', 'event', 'ip', 'user_id', 'product_id', 'product_name',
                 'product_price', 'product_category', 'currency', 'product_section',
                 'response_code', 'device_type', 'os', 'browser')
           OR kind = 'purchase' AND field IN ('quantity', 'payment_method', 'total_amount',
                                              'shipping_method', 'shipping_cost') AS declared
FROM message_texts, json_each(body) AS m
GROUP BY 1, 2, 3
