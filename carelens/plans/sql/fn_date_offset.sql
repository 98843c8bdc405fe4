-- Agent rows of the padded window with the day before and after.
SELECT contact_id, created_date_Mvd, CAST(created_date_Mvd - 1 AS DATE) AS day_before,
       CAST(created_date_Mvd + 1 AS DATE) AS day_after
FROM agent_metrics WHERE created_date_Mvd BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
