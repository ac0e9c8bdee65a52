WITH turns AS (
    SELECT conv_id, role, row_number() OVER up_to_here - 1 AS position,
           list((role, text)) OVER up_to_here AS prefix,
           position + 1 = count(*) OVER (PARTITION BY conv_id) AS is_last,
           '<|im_start|>' || role || chr(10) AS opening,
           opening || text || '<|im_end|>' || chr(10) AS rendered
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
          FROM conversations)
    WINDOW up_to_here AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, md5(text))
),
maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies
    FROM turns ANTI JOIN (SELECT prefix FROM turns WHERE NOT is_last) USING (prefix)
    WHERE is_last GROUP BY prefix
),
placed AS (
    SELECT *, position // 512 AS part,
           sum(length(rendered)) OVER (PARTITION BY conv_id, position // 512 ORDER BY position) AS stop
    FROM turns JOIN maximal USING (conv_id)
)
SELECT conv_id, part, n_copies, count(*)::INTEGER AS n_turns,
       string_agg(rendered, '' ORDER BY position) AS text,
       coalesce(list({'start': (stop - length(rendered) + length(opening))::INTEGER, 'stop': stop::INTEGER}
                     ORDER BY position) FILTER (role = 'assistant'), []) AS trained_spans
FROM placed GROUP BY conv_id, part, n_copies
