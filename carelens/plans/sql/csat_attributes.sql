-- The survey-attribute table for its default window.
SELECT c.created_date, c.session_id, c.response_id, right(c.global_entity_id, 2) AS country, c.survey_type, c.csat,
  gc.contact_reason_l1 AS CCR1, gc.contact_reason_l2 AS CCR2, gc.contact_reason_l3 AS CCR3,
  c.qneutral AS atributo, c.qcomment AS comment, string_split(c.qneutral, ',') AS atributo_individual,
  COUNT(DISTINCT CASE WHEN c.csat < 6 AND c.survey_type = 'After Contact' THEN c.response_id END) AS csat_response_ac,
  COUNT(DISTINCT CASE WHEN c.csat < 6 AND c.survey_type = 'Self Service' THEN c.response_id END) AS csat_response_ssf,
  COUNT(DISTINCT CASE WHEN c.csat > 3 AND c.survey_type = 'After Contact' THEN c.response_id END) AS csat_positive_response_ac,
  COUNT(DISTINCT CASE WHEN c.csat > 3 AND c.survey_type = 'Self Service' THEN c.response_id END) AS csat_positive_response_ssf
FROM csat_responses c
LEFT JOIN contact_reasons gc ON c.global_ccr_code = gc.global_cr_code AND gc.contact_category = 'Customer'
WHERE c.stakeholder = 'Customer' AND c.created_date BETWEEN DATE '2024-11-10' AND DATE '2024-11-27'
GROUP BY ALL
