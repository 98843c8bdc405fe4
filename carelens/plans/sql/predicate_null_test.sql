-- Sessions flagged by whether they name an order and a first contact.
SELECT session_id, order_id IS NOT NULL AS has_order, first_contact_id IS NULL AS no_contact
FROM help_sessions WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
