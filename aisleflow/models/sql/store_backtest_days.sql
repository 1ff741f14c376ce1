-- The store forecast's rows, without the prediction.
WITH daily AS (SELECT store_id, sale_date AS day, sum(sales_qty) AS units FROM {{dated_lines}} GROUP BY 1, 2)
SELECT store_id, DATE '2025-03-24' + ahead::INTEGER AS sale_date,
    sum(if(day = DATE '2025-03-24' + ahead::INTEGER, units, 0))::BIGINT AS actual_units,
    sum(if(day = DATE '2025-03-17' + ahead::INTEGER % 7, units, 0))::BIGINT AS naive_units
FROM (SELECT *, unnest(range(14)) AS ahead FROM daily)
GROUP BY 1, 2
HAVING min(day) < '2025-03-24'
