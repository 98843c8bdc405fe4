-- Orders, by exact id text, that drew two or more customer contacts.
SELECT order_id, COUNT(DISTINCT contact_id) AS contacts,
       min(creation_timestamp) AS first_contact_at, max(creation_timestamp) AS last_contact_at
FROM contacts
WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
  AND order_id IS NOT NULL
GROUP BY order_id
HAVING COUNT(DISTINCT contact_id) >= 2
