WITH lines AS (
    SELECT doc_id, line, line_no,
           translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
),
common AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
                           FILTER (coalesce(owner, doc_id) = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
