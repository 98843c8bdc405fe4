-- Orders and dark-store orders per UTC day and country.
SELECT CAST(timezone('UTC', o.registered_at_utc) AS DATE) AS created_date,
       o.country.country_code AS country_name,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE p.is_darkstore) AS darkstore_orders,
       (COUNT(*) FILTER (WHERE p.is_darkstore))::DOUBLE / NULLIF(COUNT(*), 0) AS share
FROM order_facts o
LEFT JOIN partners p ON p.partner_id = o.restaurant.id
WHERE CAST(timezone('UTC', o.registered_at_utc) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
