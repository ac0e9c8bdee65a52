SELECT event_id, if(complete, city, 'Unknown') AS city, if(complete, region, 'Unknown') AS region,
       if(complete, country, 'Unknown') AS country, if(complete, loc, '0,0') AS loc
FROM (SELECT *, (city || region || country || loc) IS NOT NULL AS complete FROM counted_events)
WHERE kind = 'purchase'
