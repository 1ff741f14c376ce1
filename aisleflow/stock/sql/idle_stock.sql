WITH lines AS {{dated_lines}}
SELECT store_id, sku, stock_level, last_sold_at, last_price, stock_level * last_price AS stock_value
FROM {{latest_inventory}}
LEFT JOIN (SELECT store_id, sku, max(sale_timestamp) AS last_sold_at FROM lines GROUP BY 1, 2) USING (store_id, sku)
LEFT JOIN (SELECT sku, first(unit_price ORDER BY sale_timestamp DESC, unit_price) AS last_price FROM lines GROUP BY 1)
    USING (sku)
WHERE stock_level > 0 AND (last_sold_at IS NULL OR (SELECT max(sale_date) FROM lines) - last_sold_at::DATE >= 28)
