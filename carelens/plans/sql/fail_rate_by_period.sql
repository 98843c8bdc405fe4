-- Fail rate per country by ISO week and by month.
WITH o AS (
  SELECT order_id, order_status, country.country_code AS country_name, CAST(registered_at AS DATE) AS d
  FROM order_facts
  WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    AND CAST(registered_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
), p AS (
  SELECT 'week' AS period_type, CAST(date_trunc('week', d) AS DATE) AS period_start, * FROM o
  UNION ALL
  SELECT 'month' AS period_type, CAST(date_trunc('month', d) AS DATE) AS period_start, * FROM o
)
SELECT period_type, period_start, country_name,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT CASE WHEN order_status = 'REJECTED' THEN order_id END) AS rejected,
       COUNT(DISTINCT CASE WHEN order_status = 'REJECTED' THEN order_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT order_id), 0) AS fail_rate
FROM p
GROUP BY period_type, period_start, country_name
