-- Customer contacts with their first-contact-resolution flags.
SELECT c.contact_id,
       CAST(CASE WHEN r.ticket_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS frc_base,
       r.is_fcr, r.recontact
FROM contacts c
LEFT JOIN (
  SELECT ticket_id, is_fcr, CAST(CASE WHEN ranking_recontact > 0 THEN 1 ELSE 0 END AS BIGINT) AS recontact
  FROM resolutions WHERE partition_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
) r ON r.ticket_id = c.contact_id
WHERE c.stakeholder = 'Customer' AND c.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
