-- Distinct orders per local day, ISO week and month, overall and per country name (deprecated-report window).
WITH o AS (
  SELECT order_id, CAST(registered_at AS DATE) AS order_date, country.country_code AS country_name,
         country.country_name_en AS name_en
  FROM order_facts
  WHERE registered_date BETWEEN DATE '2024-06-30' AND DATE '2024-10-28'
), k AS (
  SELECT *, CAST(date_trunc('week', order_date) AS DATE) AS wk, CAST(date_trunc('month', order_date) AS DATE) AS mo FROM o
), day_t AS (SELECT order_date, COUNT(DISTINCT order_id) AS o_day FROM k GROUP BY 1),
week_t AS (SELECT wk, COUNT(DISTINCT order_id) AS o_week FROM k GROUP BY 1),
month_t AS (SELECT mo, COUNT(DISTINCT order_id) AS o_month FROM k GROUP BY 1),
day_c AS (SELECT order_date, name_en, COUNT(DISTINCT order_id) AS o_day_c FROM k GROUP BY 1, 2),
week_c AS (SELECT wk, name_en, COUNT(DISTINCT order_id) AS o_week_c FROM k GROUP BY 1, 2),
month_c AS (SELECT mo, name_en, COUNT(DISTINCT order_id) AS o_month_c FROM k GROUP BY 1, 2),
keys AS (SELECT DISTINCT order_date, country_name, name_en, wk, mo FROM k)
SELECT DISTINCT keys.order_date, keys.country_name, o_day, o_week, o_month, o_day_c, o_week_c, o_month_c
FROM keys
JOIN day_t USING (order_date)
JOIN week_t USING (wk)
JOIN month_t USING (mo)
JOIN day_c ON day_c.order_date = keys.order_date AND day_c.name_en IS NOT DISTINCT FROM keys.name_en
JOIN week_c ON week_c.wk = keys.wk AND week_c.name_en IS NOT DISTINCT FROM keys.name_en
JOIN month_c ON month_c.mo = keys.mo AND month_c.name_en IS NOT DISTINCT FROM keys.name_en
WHERE keys.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-10-27'
