WITH daily AS (
    SELECT store_id, sku, sale_timestamp::DATE AS sale_date, sum(sales_qty) AS units
        FROM {{clean_sales}} GROUP BY 1, 2, 3
),
calendar AS (
    SELECT store_id, sku, stock_level, (SELECT max(sale_date) FROM daily) - unnest(range(28))::INTEGER AS sale_date
    FROM {{latest_inventory}}
)
SELECT store_id, sku, stock_level, avg(coalesce(units, 0)) AS mean_units, stddev_samp(coalesce(units, 0)) AS sd_units,
    stock_level / nullif(mean_units, 0) AS days_of_cover,
    7 * mean_units + 1.65 * sd_units * sqrt(7) AS reorder_point, stock_level < reorder_point AS reorder
FROM calendar LEFT JOIN daily USING (store_id, sku, sale_date)
GROUP BY 1, 2, 3
