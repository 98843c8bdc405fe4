-- Contact instants as UTC wall-clock times.
SELECT contact_id, timezone('UTC', creation_timestamp) AS created_at_wallclock,
       timezone('UTC', resolution_timestamp) AS resolved_at_wallclock
FROM contacts
