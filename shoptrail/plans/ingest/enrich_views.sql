SELECT event_id, timestamp, user_id, product_id, product_name, euro_price::DOUBLE AS product_price,
       product_category, currency, product_section, device_type, os, browser,
       city, region, country, loc
FROM counted_events WHERE kind = 'view'
