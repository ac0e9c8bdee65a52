WITH requests AS (
    SELECT DISTINCT lower(user_id) AS id FROM page_hits
    WHERE response_code = 403
      AND regexp_full_match(user_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
),
searched AS (
    SELECT kind || '_events' AS source, timestamp::DATE AS day, user_id AS text FROM archive
    UNION ALL SELECT kind || '_messages', received_at::DATE, value::VARCHAR FROM message_texts
    UNION ALL SELECT 'page_hits', timestamp::DATE, user_id FROM complete_hits
    UNION ALL SELECT 'checkouts', timestamp::DATE, user_id FROM complete_checkouts
)
SELECT source, day, count(*) FILTER (erased) AS erased_rows, count(*) - erased_rows AS kept_rows
FROM (SELECT *, EXISTS (FROM requests WHERE contains(lower(text), id)) AS erased FROM searched)
GROUP BY source, day
