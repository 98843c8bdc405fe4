-- Attribute answers split at every comma.
SELECT response_id, qneutral, string_split(qneutral, ',') AS pieces FROM csat_responses
