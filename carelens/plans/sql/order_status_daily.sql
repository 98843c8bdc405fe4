-- Distinct orders and rows per local day, country, vertical and status.
SELECT CAST(registered_at AS DATE) AS order_date,
       country.country_code AS country_name,
       business_type.business_type_name AS vertical,
       order_status,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS "rows"
FROM order_facts
WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
