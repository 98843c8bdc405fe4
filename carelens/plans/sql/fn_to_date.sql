-- Local and UTC days of each order.
SELECT order_id, CAST(registered_at AS DATE) AS local_date, CAST(timezone('UTC', registered_at_utc) AS DATE) AS utc_date
FROM order_facts
