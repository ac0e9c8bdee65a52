SELECT file_id, line_no, sku, name, price, terms, currency, section FROM delivered_products
