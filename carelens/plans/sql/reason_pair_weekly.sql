-- Contacts per week, country and pair of help-center and agent-typed level-3 reasons.
WITH retyping AS (
WITH steps AS (
  SELECT s.session_id, s.page_id, s.contact_reason_level_3, e.c.contact_id AS contact_id
  FROM navigation_steps s
  LEFT JOIN LATERAL (SELECT unnest(s.contacts_created) AS c) e ON TRUE
  WHERE s.stakeholder = 'Customer' AND s.created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
), n AS (
  SELECT steps.contact_id, steps.session_id, steps.page_id, gc.contact_reason_l3 AS hc_ccr3
  FROM steps LEFT JOIN contact_reasons gc
    ON steps.contact_reason_level_3 = gc.global_cr_code AND gc.contact_category = 'Customer'
  WHERE steps.contact_id IS NOT NULL
)
SELECT c.contact_id, n.session_id, n.page_id, n.hc_ccr3, c.contact_reason_l3 AS contact_ccr3,
  CAST(CASE WHEN n.hc_ccr3 IS NOT NULL AND c.contact_reason_l3 IS NOT NULL AND n.hc_ccr3 <> c.contact_reason_l3
            THEN 1 ELSE 0 END AS BIGINT) AS retyped
FROM contacts c LEFT JOIN n ON n.contact_id = c.contact_id
WHERE c.stakeholder = 'Customer' AND c.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
  AND c.contact_resolution_skill <> 'courier-business'
)
SELECT CAST(date_trunc('week', c.created_date) AS DATE) AS week, right(c.global_entity_id, 2) AS country_name,
       r.hc_ccr3, r.contact_ccr3, COUNT(DISTINCT r.contact_id) AS contacts,
       COUNT(DISTINCT CASE WHEN r.retyped = 1 THEN r.contact_id END) AS retyped
FROM retyping r JOIN contacts c ON c.contact_id = r.contact_id
GROUP BY ALL
