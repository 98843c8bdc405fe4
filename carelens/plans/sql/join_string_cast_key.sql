-- Sessions matched to orders by the decimal text of the order id.
SELECT s.session_id, s.order_id, o.order_id AS matched_order_id
FROM (SELECT session_id, order_id FROM help_sessions WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27') s
LEFT JOIN (SELECT order_id FROM order_facts WHERE registered_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28') o
  ON CAST(o.order_id AS VARCHAR) = s.order_id
