-- Sessions labelled by whether they name an order.
SELECT session_id, CASE WHEN order_id IS NOT NULL THEN 'Order related' ELSE 'Non order related' END AS order_related
FROM help_sessions WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
