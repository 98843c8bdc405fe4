-- Rows, distinct rows, distinct keys and repeated keys of every raw input.
SELECT 'order_facts' AS table_name,
  (SELECT COUNT(*) FROM order_facts) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_facts)) AS distinct_rows,
  (SELECT COUNT(DISTINCT order_id) FROM order_facts) AS key_values,
  (SELECT COUNT(*) FROM (SELECT order_id FROM order_facts WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_failures' AS table_name,
  (SELECT COUNT(*) FROM order_failures) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_failures)) AS distinct_rows,
  (SELECT COUNT(DISTINCT order_id) FROM order_failures) AS key_values,
  (SELECT COUNT(*) FROM (SELECT order_id FROM order_failures WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'delivery_notifications' AS table_name,
  (SELECT COUNT(*) FROM delivery_notifications) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery_notifications)) AS distinct_rows,
  (SELECT COUNT(DISTINCT command_id) FROM delivery_notifications) AS key_values,
  (SELECT COUNT(*) FROM (SELECT command_id FROM delivery_notifications WHERE command_id IS NOT NULL GROUP BY command_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'help_sessions' AS table_name,
  (SELECT COUNT(*) FROM help_sessions) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM help_sessions)) AS distinct_rows,
  (SELECT COUNT(DISTINCT session_id) FROM help_sessions) AS key_values,
  (SELECT COUNT(*) FROM (SELECT session_id FROM help_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'session_details' AS table_name,
  (SELECT COUNT(*) FROM session_details) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM session_details)) AS distinct_rows,
  (SELECT COUNT(DISTINCT session_id) FROM session_details) AS key_values,
  (SELECT COUNT(*) FROM (SELECT session_id FROM session_details WHERE session_id IS NOT NULL GROUP BY session_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'csat_responses' AS table_name,
  (SELECT COUNT(*) FROM csat_responses) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM csat_responses)) AS distinct_rows,
  (SELECT COUNT(DISTINCT response_id) FROM csat_responses) AS key_values,
  (SELECT COUNT(*) FROM (SELECT response_id FROM csat_responses WHERE response_id IS NOT NULL GROUP BY response_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'contacts' AS table_name,
  (SELECT COUNT(*) FROM contacts) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM contacts)) AS distinct_rows,
  (SELECT COUNT(DISTINCT contact_id) FROM contacts) AS key_values,
  (SELECT COUNT(*) FROM (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'agent_metrics' AS table_name,
  (SELECT COUNT(*) FROM agent_metrics) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM agent_metrics)) AS distinct_rows,
  (SELECT COUNT(DISTINCT contact_id) FROM agent_metrics) AS key_values,
  (SELECT COUNT(*) FROM (SELECT contact_id FROM agent_metrics WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'resolutions' AS table_name,
  (SELECT COUNT(*) FROM resolutions) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM resolutions)) AS distinct_rows,
  (SELECT COUNT(DISTINCT ticket_id) FROM resolutions) AS key_values,
  (SELECT COUNT(*) FROM (SELECT ticket_id FROM resolutions WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'navigation_steps' AS table_name,
  (SELECT COUNT(*) FROM navigation_steps) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM navigation_steps)) AS distinct_rows,
  (SELECT COUNT(DISTINCT session_id) FROM navigation_steps) AS key_values,
  (SELECT COUNT(*) FROM (SELECT session_id FROM navigation_steps WHERE session_id IS NOT NULL GROUP BY session_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'partners' AS table_name,
  (SELECT COUNT(*) FROM partners) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM partners)) AS distinct_rows,
  (SELECT COUNT(DISTINCT partner_id) FROM partners) AS key_values,
  (SELECT COUNT(*) FROM (SELECT partner_id FROM partners WHERE partner_id IS NOT NULL GROUP BY partner_id HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'contact_reasons' AS table_name,
  (SELECT COUNT(*) FROM contact_reasons) AS "rows",
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM contact_reasons)) AS distinct_rows,
  (SELECT COUNT(DISTINCT global_cr_code) FROM contact_reasons) AS key_values,
  (SELECT COUNT(*) FROM (SELECT global_cr_code FROM contact_reasons WHERE global_cr_code IS NOT NULL GROUP BY global_cr_code HAVING COUNT(*) > 1)) AS repeated_keys
