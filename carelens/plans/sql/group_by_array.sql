-- Distinct customer responses per survey type and attribute list.
SELECT survey_type, string_split(qneutral, ',') AS atributo_individual, COUNT(DISTINCT response_id) AS responses
FROM csat_responses WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-11-10' AND DATE '2024-11-27'
GROUP BY ALL
