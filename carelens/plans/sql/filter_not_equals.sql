-- Customer contacts not resolved by the courier-business skill.
SELECT contact_id, contact_resolution_skill FROM contacts
WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27' AND contact_resolution_skill <> 'courier-business'
