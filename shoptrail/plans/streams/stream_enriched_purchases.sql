SELECT partition_id, msg_offset, timestamp::DATE AS event_date, user_id, product_id,
       product_category, total_price::DOUBLE AS total_price, city, region, country, loc
FROM counted_messages WHERE kind = 'purchase'
