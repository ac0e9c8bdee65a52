WITH RECURSIVE sightings AS (
    SELECT ip, device_type, os, browser, user_id FROM view_events WHERE user_id <> ''
    GROUP BY ip, device_type, os, browser, user_id
    QUALIFY count(*) OVER (PARTITION BY ip, device_type, os, browser) <= 5
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM sightings AS a JOIN sightings AS b USING (ip, device_type, os, browser)
), reach AS (
    SELECT user_id, user_id AS reached FROM view_events WHERE user_id <> ''
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY user_id
