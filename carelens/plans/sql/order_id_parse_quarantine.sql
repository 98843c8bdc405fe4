-- Failure and notification rows whose order id text is not a valid integer.
SELECT 'order_failures' AS source, order_id AS raw_order_id, registered_date AS event_date,
       CASE WHEN order_id IS NULL THEN 'null' ELSE 'not_integer' END AS reason
FROM order_failures
WHERE order_id IS NULL OR NOT regexp_full_match(trim(order_id), '[+-]?[0-9]+')
   OR TRY_CAST(trim(order_id) AS BIGINT) IS NULL
UNION ALL
SELECT 'delivery_notifications', content.order_id, CAST(timezone('UTC', "timestamp") AS DATE),
       CASE WHEN content.order_id IS NULL THEN 'null' ELSE 'not_integer' END
FROM delivery_notifications
WHERE content.order_id IS NULL OR NOT regexp_full_match(trim(content.order_id), '[+-]?[0-9]+')
   OR TRY_CAST(trim(content.order_id) AS BIGINT) IS NULL
