-- Latest customer-service agent row per contact in the padded default window.
SELECT contact_id, created_at_Mvd, lob, payment_method, queue_time, avg_r_time, is_sla30_fa_ind, is_fcr_ind,
       is_transf_chat_ind, ga_ind, sat_comment
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY contact_id ORDER BY created_at_Mvd DESC NULLS LAST,
      lob DESC NULLS LAST, payment_method DESC NULLS LAST, queue_time DESC NULLS LAST, avg_r_time DESC NULLS LAST,
      is_sla30_fa_ind DESC NULLS LAST, is_fcr_ind DESC NULLS LAST, is_transf_chat_ind DESC NULLS LAST,
      ga_ind DESC NULLS LAST, sat_comment DESC NULLS LAST) AS rn
  FROM agent_metrics
  WHERE service = 'Customer' AND created_date_Mvd BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
) WHERE rn = 1
