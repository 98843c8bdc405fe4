-- How the text order ids of each source match the order facts.
WITH ids AS (
  SELECT 'order_failures.order_id' AS source, order_id AS raw_id FROM order_failures
  UNION ALL SELECT 'delivery_notifications.content.order_id', content.order_id FROM delivery_notifications
  UNION ALL SELECT 'help_sessions.order_id', order_id FROM help_sessions
  UNION ALL SELECT 'contacts.order_id', order_id FROM contacts
  UNION ALL SELECT 'csat_responses.order_id', order_id FROM csat_responses
), flagged AS (
  SELECT source, raw_id,
    raw_id IN (SELECT CAST(order_id AS VARCHAR) FROM order_facts) AS text_hit,
    (CASE WHEN regexp_full_match(trim(raw_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw_id) AS BIGINT) END)
      IN (SELECT order_id FROM order_facts) AS num_hit
  FROM ids
)
SELECT source, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE raw_id IS NULL) AS null_ids,
  COUNT(*) FILTER (WHERE text_hit) AS text_matches, COUNT(*) FILTER (WHERE num_hit) AS parsed_matches,
  COUNT(*) FILTER (WHERE raw_id IS NOT NULL AND NOT coalesce(text_hit, FALSE) AND NOT coalesce(num_hit, FALSE)) AS unmatched
FROM flagged GROUP BY source
