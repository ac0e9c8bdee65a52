SELECT 'shop-' || event AS topic, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp,
       event, ip, user_id, product_id, product_name, product_price, product_category, currency,
       product_section, quantity, response_code, device_type, os, browser, payment_method,
       total_amount, shipping_method, shipping_cost
FROM logged_events
