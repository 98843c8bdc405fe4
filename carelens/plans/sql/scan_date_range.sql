-- Survey responses created in the survey-report window.
SELECT response_id, created_date, survey_type, csat FROM csat_responses
WHERE created_date BETWEEN DATE '2024-11-10' AND DATE '2024-11-27'
