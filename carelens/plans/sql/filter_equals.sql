-- Sessions whose stakeholder is exactly 'Customer', stored in the window.
SELECT session_id, created_date, stakeholder FROM help_sessions
WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
