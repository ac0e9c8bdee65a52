SELECT event_id, timestamp, user_id, product_id, product_name, euro_price::DOUBLE AS product_price,
       product_category, product_section, quantity, device_type, os, browser, payment_method,
       euro_amount::DOUBLE AS total_amount, shipping_method, euro_shipping::DOUBLE AS shipping_cost,
       city, region, country, loc, total_price::DOUBLE AS total_price
FROM counted_events WHERE kind = 'purchase'
