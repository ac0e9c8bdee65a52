SELECT floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell,
       count(*) FILTER (kind = 'view') AS total_views,
       count(*) FILTER (kind = 'purchase') AS total_purchases
FROM counted_events GROUP BY ALL
