-- Customer contacts projected and renamed as the contact report names them.
SELECT contact_id, created_date, right(global_entity_id, 2) AS country_name, creation_timestamp AS created_at_utc,
       resolution_timestamp AS resolution_at_utc, local_contact_reason AS CCR4, handling_time_secs AS AHT,
       first_reply_time_secs AS FRT
FROM contacts WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
