-- Share of customer contacts with a resolution record that were recontacts.
WITH r AS (
  SELECT ticket_id, bool_or(ranking_recontact > 0) AS is_recontact, bool_or(is_fcr = 1) AS is_resolved
  FROM resolutions GROUP BY ticket_id
)
SELECT c.created_date, right(c.global_entity_id, 2) AS country_name, c.contact_reason_l1 AS CCR1,
  COUNT(DISTINCT c.contact_id) AS contacts,
  COUNT(DISTINCT c.contact_id) FILTER (WHERE r.ticket_id IS NOT NULL) AS with_resolution,
  COUNT(DISTINCT c.contact_id) FILTER (WHERE r.is_recontact) AS recontacts,
  COUNT(DISTINCT c.contact_id) FILTER (WHERE r.is_resolved) AS fcr,
  (COUNT(DISTINCT c.contact_id) FILTER (WHERE r.is_recontact))::DOUBLE
    / NULLIF(COUNT(DISTINCT c.contact_id) FILTER (WHERE r.ticket_id IS NOT NULL), 0) AS recontact_rate
FROM contacts c LEFT JOIN r ON r.ticket_id = c.contact_id
WHERE c.stakeholder = 'Customer' AND c.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
