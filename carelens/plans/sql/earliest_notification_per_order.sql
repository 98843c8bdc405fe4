-- Earliest notification per raw order id text, with the parsed id.
SELECT raw_order_id,
       CASE WHEN regexp_full_match(trim(raw_order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw_order_id) AS BIGINT) END AS order_id_num,
       "timestamp", customer_issue
FROM (
  SELECT content.order_id AS raw_order_id, "timestamp", content.customer_notification_type AS customer_issue,
         ROW_NUMBER() OVER (PARTITION BY content.order_id ORDER BY "timestamp" ASC NULLS FIRST,
                            content.customer_notification_type ASC NULLS FIRST) AS rn
  FROM delivery_notifications
  WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
) WHERE rn = 1
