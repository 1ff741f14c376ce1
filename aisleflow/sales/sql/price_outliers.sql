WITH lines AS {{dated_lines}}
SELECT transaction_id, sku, store_id, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM lines
JOIN (SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price FROM lines GROUP BY 1)
    USING (sku)
WHERE unit_price > 2 * median_price OR unit_price < median_price / 2
