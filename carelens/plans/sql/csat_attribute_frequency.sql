-- Responses naming each trimmed attribute, per day and survey type.
WITH r AS (
  SELECT DISTINCT created_date, survey_type, response_id, csat, trim(piece) AS attribute
  FROM (SELECT *, unnest(string_split(qneutral, ',')) AS piece FROM csat_responses
        WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
          AND qneutral IS NOT NULL)
)
SELECT created_date, survey_type, attribute,
  COUNT(DISTINCT response_id) AS responses,
  COUNT(DISTINCT CASE WHEN csat > 3 THEN response_id END) AS positive,
  COUNT(DISTINCT CASE WHEN csat < 6 THEN response_id END) AS valid
FROM r WHERE length(attribute) > 0
GROUP BY ALL
