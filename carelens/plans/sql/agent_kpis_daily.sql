-- Daily agent indicators from each contact's latest customer-service agent row.
WITH s AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY created_at_Mvd DESC NULLS LAST,
        lob DESC NULLS LAST, payment_method DESC NULLS LAST, queue_time DESC NULLS LAST, avg_r_time DESC NULLS LAST,
        is_sla30_fa_ind DESC NULLS LAST, is_fcr_ind DESC NULLS LAST, is_transf_chat_ind DESC NULLS LAST,
        ga_ind DESC NULLS LAST, sat_comment DESC NULLS LAST) AS rn
    FROM agent_metrics
    WHERE service = 'Customer' AND created_date_Mvd BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
  ) WHERE rn = 1
)
SELECT c.created_date, right(c.global_entity_id, 2) AS country_name,
  COUNT(DISTINCT c.contact_id) AS contacts,
  COUNT(DISTINCT c.contact_id) FILTER (WHERE s.contact_id IS NOT NULL) AS with_agent_row,
  CAST(coalesce(sum(s.is_sla30_fa_ind), 0) AS BIGINT) AS sla30,
  CAST(coalesce(sum(s.is_transf_chat_ind), 0) AS BIGINT) AS transfers,
  CAST(coalesce(sum(s.ga_ind), 0) AS BIGINT) AS ga,
  avg(s.queue_time) AS queue_time_avg
FROM contacts c LEFT JOIN s ON s.contact_id = c.contact_id
WHERE c.stakeholder = 'Customer' AND c.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
GROUP BY ALL
