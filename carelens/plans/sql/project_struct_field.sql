-- Nested fields of the order facts.
SELECT order_id, country.country_code AS country_code, country.country_name_en AS country_name_en,
       business_type.business_type_name AS business_type_name, restaurant.id AS partner_id
FROM order_facts
