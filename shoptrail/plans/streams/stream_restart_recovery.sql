SELECT stage, country, product_category, count(*) AS total_views
FROM (SELECT *, unnest(['first', 'recovered', 'idle']) AS stage FROM counted_messages)
WHERE kind = 'view' AND (stage <> 'first' OR received_at < DATE '2025-03-10')
GROUP BY ALL
