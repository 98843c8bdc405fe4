-- First day of the month of each order's local day.
SELECT order_id, CAST(date_trunc('month', CAST(registered_at AS DATE)) AS DATE) AS month FROM order_facts
