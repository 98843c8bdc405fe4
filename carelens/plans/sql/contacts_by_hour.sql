-- Customer contacts per UTC hour, country and channel.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', creation_timestamp))) AS "hour",
       right(global_entity_id, 2) AS country_name, case_origin, COUNT(DISTINCT contact_id) AS contacts
FROM contacts
WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
