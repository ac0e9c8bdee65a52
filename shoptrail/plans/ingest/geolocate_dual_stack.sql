SELECT event_id, if(p.ip IS NULL, 'Unknown', city) AS city,
       if(p.ip IS NULL, 'Unknown', region) AS region,
       if(p.ip IS NULL, 'Unknown', country) AS country, if(p.ip IS NULL, '0,0', loc) AS loc
FROM view_events AS e
LEFT JOIN dual_stack_places AS p ON p.ip = e.ip
