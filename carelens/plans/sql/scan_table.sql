-- The partner dimension as stored.
SELECT partner_id, partner_name, country_code, is_darkstore FROM partners
