-- Session reason levels with 'NULL' for a missing level.
SELECT s.session_id, coalesce(gc.contact_reason_l1, 'NULL') AS CCR1, coalesce(gc.contact_reason_l2, 'NULL') AS CCR2,
       coalesce(gc.contact_reason_l3, 'NULL') AS CCR3
FROM (SELECT * FROM help_sessions WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27') s
LEFT JOIN contact_reasons gc ON s.last_leaf_ccr = gc.global_cr_code AND gc.contact_category = 'Customer'
