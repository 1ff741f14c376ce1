SELECT week_start, sku, sum(sales_qty)::BIGINT AS estimated_units,
    (sum(estimated_units) OVER (PARTITION BY week_start))::BIGINT AS week_units
FROM {{dated_lines}}
GROUP BY 1, 2
QUALIFY 200 * estimated_units >= week_units
