-- Order rows per registration day of the default window.
SELECT registered_date, COUNT(*) AS orders FROM order_facts
WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27' GROUP BY registered_date
