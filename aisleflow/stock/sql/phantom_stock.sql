WITH sold AS (
    SELECT store_id, sku, max(sale_date) AS last_sold_on,
        (max(max(sale_date)) OVER store - max(sale_date))::INTEGER AS silent_days,
        count(DISTINCT sale_date) / (max(sale_date) - min(min(sale_date)) OVER store + 2) AS selling_chance
    FROM {{dated_lines}}
    GROUP BY 1, 2
    WINDOW store AS (PARTITION BY store_id)
)
SELECT store_id, sku, stock_level, last_sold_on, silent_days, selling_chance,
    pow(1 - selling_chance, silent_days) AS silence_chance
FROM {{latest_inventory}} JOIN sold USING (store_id, sku)
WHERE stock_level > 0 AND silence_chance < 0.01
