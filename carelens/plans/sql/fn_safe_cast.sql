-- Notification order id texts read as integers.
SELECT command_id, content.order_id AS raw_order_id,
  CASE WHEN regexp_full_match(trim(content.order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(content.order_id) AS BIGINT) END AS order_id_num
FROM delivery_notifications
