-- Five most frequent level-3 reasons per country and ISO week.
WITH r AS (
  SELECT CAST(date_trunc('week', created_date) AS DATE) AS week, right(global_entity_id, 2) AS country_name,
         contact_reason_l3 AS reason, COUNT(DISTINCT contact_id) AS contacts
  FROM contacts
  WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    AND contact_reason_l3 IS NOT NULL AND contact_reason_l3 <> 'Contact without CR'
  GROUP BY ALL
)
SELECT week, country_name, "rank", reason, contacts FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY week, country_name ORDER BY contacts DESC, reason ASC) AS BIGINT) AS "rank"
  FROM r
) WHERE "rank" <= 5
