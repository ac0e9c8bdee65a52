SELECT partition_id, msg_offset, timestamp,
       event, ip, user_id, product_id, product_name, product_price, product_category, currency,
       product_section, response_code, device_type, os, browser
FROM messages WHERE kind = 'view'
