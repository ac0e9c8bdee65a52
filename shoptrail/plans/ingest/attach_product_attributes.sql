SELECT hit_id, product_id, product_name, product_price, product_category, currency, product_section
FROM complete_hits
