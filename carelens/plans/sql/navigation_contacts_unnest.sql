-- One row per contact a customer help-center step created; steps without any keep one row.
SELECT s.session_id, s.page_id, s.contact_reason_level_3, s.created_date, e.c.contact_id AS contact_id
FROM navigation_steps s
LEFT JOIN LATERAL (SELECT unnest(s.contacts_created) AS c) e ON TRUE
WHERE s.stakeholder = 'Customer' AND s.created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
