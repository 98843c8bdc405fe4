-- Monday of the ISO week of each order's local day.
SELECT order_id, CAST(date_trunc('week', CAST(registered_at AS DATE)) AS DATE) AS week FROM order_facts
