-- Failure rows matched to orders by the integer their id text reads as.
SELECT f.order_id, f.order_id_num, o.order_id AS matched_order_id
FROM (SELECT order_id, CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id_num
      FROM order_failures WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27') f
LEFT JOIN (SELECT DISTINCT order_id FROM order_facts) o ON o.order_id = f.order_id_num
