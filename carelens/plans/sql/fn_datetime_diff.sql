-- Whole seconds from contact creation to the order's rejection, and from rejection to resolution.
WITH f AS (
  SELECT order_id, rejected_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY registered_date DESC NULLS LAST,
        rejected_at DESC NULLS LAST, accionador_level2 DESC NULLS LAST) AS rn
    FROM order_failures WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
  ) WHERE rn = 1
)
SELECT c.contact_id,
  date_diff('second', date_trunc('second', timezone('UTC', c.creation_timestamp)), date_trunc('second', f.rejected_at)) AS secs_after_creation,
  date_diff('second', date_trunc('second', f.rejected_at), date_trunc('second', timezone('UTC', c.resolution_timestamp))) AS secs_before_resolution
FROM contacts c LEFT JOIN f ON f.order_id = c.order_id
WHERE c.stakeholder = 'Customer' AND c.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
