-- Missing and unknown reason codes of sessions and survey responses per day.
WITH codes AS (SELECT DISTINCT global_cr_code FROM contact_reasons WHERE contact_category = 'Customer'),
s AS (
  SELECT 'help_sessions' AS source, created_date, last_leaf_ccr AS code FROM help_sessions
  UNION ALL SELECT 'csat_responses', created_date, global_ccr_code FROM csat_responses
)
SELECT s.source, s.created_date, COUNT(*) AS "rows",
  COUNT(*) FILTER (WHERE s.code IS NULL) AS null_code,
  COUNT(*) FILTER (WHERE s.code IS NOT NULL AND c.global_cr_code IS NULL) AS unknown_code,
  COUNT(*) FILTER (WHERE c.global_cr_code IS NOT NULL) AS known
FROM s LEFT JOIN codes c ON c.global_cr_code = s.code
GROUP BY s.source, s.created_date
