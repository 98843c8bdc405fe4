-- Dark-store flag of every order row.
SELECT o.order_id, o.restaurant.id AS partner_id, CASE WHEN p.is_darkstore THEN 'Yes' ELSE 'No' END AS isDmart
FROM order_facts o LEFT JOIN partners p ON p.partner_id = o.restaurant.id
