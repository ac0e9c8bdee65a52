WITH legs AS (
    SELECT *, lag({event_id: event_id, timestamp: timestamp, lat: lat, lon: lon})
                  OVER (PARTITION BY user_id ORDER BY timestamp, event_id) AS previous
    FROM counted_events
    WHERE kind = 'view' AND user_id IS NOT NULL AND timestamp IS NOT NULL AND lat IS NOT NULL
)
SELECT event_id, previous.event_id AS previous_event_id, user_id,
       6371 * acos(greatest(-1, least(1,
           sin(radians(lat)) * sin(radians(previous.lat))
           + cos(radians(lat)) * cos(radians(previous.lat)) * cos(radians(lon - previous.lon))
       ))) AS distance_km,
       epoch(timestamp - previous.timestamp) AS seconds
FROM legs
WHERE previous.event_id IS NOT NULL AND distance_km > 500
  AND (seconds = 0 OR distance_km / (seconds / 3600) > 1000)
