-- Fail rate per partner and local day, with the dark-store flag.
WITH o AS (
  SELECT CAST(registered_at AS DATE) AS order_date, country.country_code AS country_name, restaurant.id AS partner_id,
         COUNT(DISTINCT order_id) AS orders,
         COUNT(DISTINCT CASE WHEN order_status = 'REJECTED' THEN order_id END) AS rejected
  FROM order_facts
  WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    AND CAST(registered_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    AND restaurant.id IS NOT NULL
  GROUP BY ALL
)
SELECT o.order_date, o.country_name, o.partner_id, CASE WHEN p.is_darkstore THEN 'Yes' ELSE 'No' END AS isDmart,
       o.orders, o.rejected, o.rejected::DOUBLE / NULLIF(o.orders, 0) AS fail_rate
FROM o LEFT JOIN partners p ON p.partner_id = o.partner_id
