SELECT p.partition_id, p.msg_offset, count(v.timestamp) AS matching_views,
       max(v.timestamp) AS last_view
FROM (FROM messages WHERE kind = 'purchase' AND response_code = 200) AS p
LEFT JOIN (FROM messages WHERE kind = 'view' AND response_code = 200) AS v
  ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND v.timestamp BETWEEN p.timestamp - INTERVAL 1800 SECOND AND p.timestamp
GROUP BY ALL
