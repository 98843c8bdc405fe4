-- Distinct orders per local day.
SELECT CAST(registered_at AS DATE) AS order_date, COUNT(DISTINCT order_id) AS orders FROM order_facts
WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27' AND CAST(registered_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY 1
