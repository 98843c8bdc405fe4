-- Upper-cased vertical names.
SELECT order_id, upper(business_type.business_type_name) AS vertical_type FROM order_facts
