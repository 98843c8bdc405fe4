-- Average handling and first-reply seconds per day, country and channel.
SELECT created_date, right(global_entity_id, 2) AS country_name, case_origin,
       COUNT(*) AS contacts, avg(handling_time_secs) AS aht_avg, avg(first_reply_time_secs) AS frt_avg,
       COUNT(*) FILTER (WHERE resolution_timestamp IS NULL) AS open_contacts
FROM contacts
WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
