-- The clean sales lines that can be placed and valued, with their UTC date and week.
SELECT *, sale_timestamp::DATE AS sale_date, date_trunc('week', sale_timestamp)::DATE AS week_start
FROM {{clean_sales}}
WHERE store_id IS NOT NULL AND sale_timestamp IS NOT NULL AND isfinite(unit_price)
