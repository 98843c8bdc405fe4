-- Share of distinct orders rejected per local day and country.
SELECT CAST(registered_at AS DATE) AS order_date,
       country.country_code AS country_name,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT CASE WHEN order_status = 'REJECTED' THEN order_id END) AS rejected,
       COUNT(DISTINCT CASE WHEN order_status = 'REJECTED' THEN order_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT order_id), 0) AS fail_rate
FROM order_facts
WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
  AND CAST(registered_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
