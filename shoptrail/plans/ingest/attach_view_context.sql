SELECT checkout_id, timestamp, quantity, response_code, view_found, ip, user_id, product_id,
       product_name, product_price, product_category, currency, product_section, device_type, os,
       browser, total_amount
FROM complete_checkouts
