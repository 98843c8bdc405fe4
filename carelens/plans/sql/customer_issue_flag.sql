-- Per order of the default window, the type of its latest notification.
WITH n AS (
  SELECT oid, customer_issue FROM (
    SELECT oid, customer_issue,
           ROW_NUMBER() OVER (PARTITION BY oid ORDER BY "timestamp" DESC NULLS LAST, customer_issue DESC NULLS LAST) AS rn
    FROM (
      SELECT CASE WHEN regexp_full_match(trim(content.order_id), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(content.order_id) AS BIGINT) END AS oid,
             content.customer_notification_type AS customer_issue, "timestamp"
      FROM delivery_notifications
      WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    ) WHERE oid IS NOT NULL
  ) WHERE rn = 1
), o AS (
  SELECT DISTINCT order_id FROM order_facts
  WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
)
SELECT o.order_id, n.customer_issue, n.customer_issue IS NOT NULL AS has_customer_issue
FROM o LEFT JOIN n ON n.oid = o.order_id
