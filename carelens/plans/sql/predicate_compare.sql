-- Survey validity and positivity as three-valued comparisons.
SELECT response_id, csat, csat < 6 AS is_valid, csat > 3 AS is_positive FROM csat_responses
WHERE created_date BETWEEN DATE '2024-11-10' AND DATE '2024-11-27'
