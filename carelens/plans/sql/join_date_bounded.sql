-- Sessions with the detail rows dated in the window.
SELECT s.session_id, d.csat_trigger, d.template
FROM (SELECT session_id FROM help_sessions WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-01-27') s
LEFT JOIN (SELECT * FROM session_details WHERE created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27') d ON d.session_id = s.session_id
