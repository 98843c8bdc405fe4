-- Customer sessions, sessions that led to a contact, and the contact rate.
SELECT CAST(timezone('UTC', s.created_at) AS DATE) AS created_date, right(s.global_entity_id, 2) AS country_name,
       coalesce(gc.contact_reason_l1, 'NULL') AS CCR1,
       COUNT(DISTINCT s.session_id) AS sessions,
       COUNT(DISTINCT s.session_id) FILTER (WHERE s.first_contact_id IS NOT NULL) AS with_contact,
       (COUNT(DISTINCT s.session_id) FILTER (WHERE s.first_contact_id IS NOT NULL))::DOUBLE
         / NULLIF(COUNT(DISTINCT s.session_id), 0) AS contact_rate
FROM help_sessions s
LEFT JOIN contact_reasons gc ON s.last_leaf_ccr = gc.global_cr_code AND gc.contact_category = 'Customer'
WHERE s.stakeholder = 'Customer'
  AND CAST(timezone('UTC', s.created_at) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
