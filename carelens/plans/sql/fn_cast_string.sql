-- Integer order ids as decimal text.
SELECT order_id, CAST(order_id AS VARCHAR) AS order_text FROM order_facts
