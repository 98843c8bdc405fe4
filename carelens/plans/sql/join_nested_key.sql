-- Orders joined to their partner on the nested partner id.
SELECT o.order_id, o.restaurant.id AS restaurant_id, p.partner_id, p.partner_name, p.is_darkstore
FROM order_facts o LEFT JOIN partners p ON p.partner_id = o.restaurant.id
