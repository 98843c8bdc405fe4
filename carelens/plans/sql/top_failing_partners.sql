-- Ten partners with the most rejected orders per country and ISO week.
WITH per_partner AS (
  SELECT CAST(date_trunc('week', CAST(registered_at AS DATE)) AS DATE) AS week,
         country.country_code AS country_name,
         restaurant.id AS partner_id,
         COUNT(DISTINCT order_id) AS orders,
         COUNT(DISTINCT CASE WHEN order_status = 'REJECTED' THEN order_id END) AS rejected
  FROM order_facts
  WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    AND restaurant.id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY week, country_name ORDER BY rejected DESC, partner_id ASC) AS "rank"
  FROM per_partner WHERE rejected > 0
)
SELECT r.week, r.country_name, CAST(r."rank" AS BIGINT) AS "rank", r.partner_id, p.partner_name,
       r.orders, r.rejected, r.rejected::DOUBLE / NULLIF(r.orders, 0) AS fail_rate
FROM ranked r
LEFT JOIN partners p ON p.partner_id = r.partner_id
WHERE r."rank" <= 10
