-- Contact reason levels with the placeholder turned into 'NULL'.
SELECT contact_id,
  CASE WHEN contact_reason_l1 = 'Contact without CR' THEN 'NULL' ELSE contact_reason_l1 END AS CCR1,
  CASE WHEN contact_reason_l2 = 'Contact without CR' THEN 'NULL' ELSE contact_reason_l2 END AS CCR2,
  CASE WHEN contact_reason_l3 = 'Contact without CR' THEN 'NULL' ELSE contact_reason_l3 END AS CCR3
FROM contacts WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
