-- Latest failure per raw order id text by rejection time; ties by the other columns.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
      rejected_at DESC NULLS LAST, registered_date DESC NULLS LAST, reject_reason DESC NULLS LAST,
      fr_owner DESC NULLS LAST, accionador_level1 DESC NULLS LAST, accionador_level2 DESC NULLS LAST,
      cancel_tool DESC NULLS LAST, autocancellation DESC NULLS LAST,
      vendor_accepted_before_reject DESC NULLS LAST, cancel_moment_customer_facing DESC NULLS LAST,
      rejected_pdt_state DESC NULLS LAST, minutes_to_cancel DESC NULLS LAST, rider_status DESC NULLS LAST,
      customer_request_cancel DESC NULLS LAST) AS rn
  FROM order_failures
  WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-02-16'
) WHERE rn = 1
