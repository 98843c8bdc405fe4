-- Customer contacts per hundred orders, per UTC day and country.
WITH o AS (
  SELECT CAST(timezone('UTC', registered_at_utc) AS DATE) AS d, country.country_code AS k, COUNT(DISTINCT order_id) AS orders
  FROM order_facts
  WHERE CAST(timezone('UTC', registered_at_utc) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
  GROUP BY ALL
), c AS (
  SELECT created_date AS d, right(global_entity_id, 2) AS k, COUNT(DISTINCT contact_id) AS contacts
  FROM contacts
  WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
  GROUP BY ALL
)
SELECT coalesce(o.d, c.d) AS created_date, CASE WHEN o.d IS NOT NULL THEN o.k ELSE c.k END AS country_name,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(coalesce(c.contacts, 0) AS BIGINT) AS contacts,
       100.0 * coalesce(c.contacts, 0) / NULLIF(coalesce(o.orders, 0), 0) AS cpo
FROM o FULL OUTER JOIN c ON o.d IS NOT DISTINCT FROM c.d AND o.k IS NOT DISTINCT FROM c.k
