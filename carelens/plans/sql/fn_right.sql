-- Country codes from the last two characters of the sessions' entity ids.
SELECT session_id, global_entity_id, right(global_entity_id, 2) AS country_name FROM help_sessions
