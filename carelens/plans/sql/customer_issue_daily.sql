-- Distinct orders per local day and country by latest notification type.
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
)
SELECT CAST(o.registered_at AS DATE) AS order_date, o.country.country_code AS country_name, n.customer_issue,
       COUNT(DISTINCT o.order_id) AS orders
FROM order_facts o LEFT JOIN n ON n.oid = o.order_id
WHERE o.registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
  AND CAST(o.registered_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
