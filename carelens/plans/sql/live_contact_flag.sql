-- Customer contacts labelled by the live-order reason.
SELECT contact_id, contact_reason_l1 AS CCR1,
  CASE WHEN contact_reason_l1 = 'Live Order Process' THEN 'Live Contact' ELSE 'Non Live Contact' END AS live_contact
FROM contacts WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
