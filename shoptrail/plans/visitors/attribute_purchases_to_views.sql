SELECT p.event_id AS purchase_event_id, v.event_id AS view_event_id,
       (epoch_us(p.timestamp) - epoch_us(v.timestamp)) / 1e6 AS seconds_to_purchase,
       CASE WHEN v.event_id IS NULL THEN 'no_view'
            WHEN v.response_code = 200 THEN 'viewed' ELSE 'view_failed' END AS status
FROM purchase_events AS p LEFT JOIN view_events AS v
  ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND epoch_us(p.timestamp) - epoch_us(v.timestamp) BETWEEN 0 AND 86400000000
WHERE p.response_code = 200
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.timestamp DESC, v.event_id DESC) = 1
