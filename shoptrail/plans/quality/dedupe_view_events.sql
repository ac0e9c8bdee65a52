SELECT event_id, copies
FROM (SELECT * EXCLUDE (event_id), min(event_id) AS event_id, count(*) AS copies
      FROM view_events GROUP BY ALL)
