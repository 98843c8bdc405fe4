-- Every column of the session details of the window.
SELECT * FROM session_details WHERE created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
