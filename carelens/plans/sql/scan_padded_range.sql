-- Orders stored in the padded window whose UTC day lies in the window.
SELECT order_id, registered_date, CAST(timezone('UTC', registered_at_utc) AS DATE) AS utc_date
FROM order_facts
WHERE registered_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
  AND CAST(timezone('UTC', registered_at_utc) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
