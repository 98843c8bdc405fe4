-- Failure rows per order day by days between order and failure registration.
WITH o AS (
  SELECT DISTINCT order_id, CAST(registered_at AS DATE) AS order_date FROM order_facts
), f AS (
  SELECT * FROM (
    SELECT registered_date,
           CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS oid
    FROM order_failures) WHERE oid IS NOT NULL
)
SELECT o.order_date, CAST(f.registered_date - o.order_date AS BIGINT) AS lag_days, COUNT(*) AS failures
FROM f JOIN o ON o.order_id = f.oid
GROUP BY ALL
