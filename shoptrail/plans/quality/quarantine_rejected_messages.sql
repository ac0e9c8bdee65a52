SELECT kind, partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN response_code IS NULL THEN 'no_code'
            ELSE 'failed_request' END AS reason,
       response_code
FROM messages WHERE response_code IS DISTINCT FROM 200
