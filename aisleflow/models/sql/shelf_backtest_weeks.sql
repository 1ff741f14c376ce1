-- The shelf forecast's rows, without the prediction.
SELECT store_id, sku, sum(if(week_start = '2025-03-31', sales_qty, 0))::BIGINT AS actual_units,
    sum(if(week_start = '2025-03-24', sales_qty, 0))::BIGINT AS last_week_units
FROM {{dated_lines}}
GROUP BY 1, 2
HAVING min(sale_date) < '2025-03-31'
