SELECT sku, count(*) AS line_count, regr_slope(ln(sales_qty), ln(unit_price)) AS elasticity,
    regr_intercept(ln(sales_qty), ln(unit_price)) AS intercept
FROM {{dated_lines}}
WHERE unit_price > 0
GROUP BY 1
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1
