-- Failure registered last per raw order id text.
SELECT order_id, registered_date, rejected_at, accionador_level2 FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY registered_date DESC NULLS LAST,
      rejected_at DESC NULLS LAST, accionador_level2 DESC NULLS LAST) AS rn
  FROM order_failures
  WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
) WHERE rn = 1
