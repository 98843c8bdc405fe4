-- Valid and positive responses per day, country and survey type.
SELECT created_date, right(global_entity_id, 2) AS country, survey_type,
  COUNT(DISTINCT CASE WHEN csat < 6 THEN response_id END) AS valid,
  COUNT(DISTINCT CASE WHEN csat > 3 THEN response_id END) AS positive,
  COUNT(DISTINCT CASE WHEN csat > 3 AND csat < 6 THEN response_id END) AS positive_valid,
  COUNT(DISTINCT CASE WHEN csat > 3 AND csat < 6 THEN response_id END)::DOUBLE
    / NULLIF(COUNT(DISTINCT CASE WHEN csat < 6 THEN response_id END), 0) AS csat_share
FROM csat_responses
WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
