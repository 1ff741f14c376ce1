WITH intervals AS (
    SELECT store_id, sku, latest_snapshot_time AS from_time, lead(latest_snapshot_time) OVER shelf AS to_time,
        stock_level AS opening_level, lead(stock_level) OVER shelf AS closing_level
    FROM {{clean_inventory}}
    WINDOW shelf AS (PARTITION BY store_id, sku ORDER BY latest_snapshot_time)
)
SELECT intervals.*, coalesce(sum(sales_qty), 0)::BIGINT AS units_sold,
    (coalesce(sum(sales_qty), 0) + closing_level - opening_level)::BIGINT AS unexplained_units
FROM intervals
LEFT JOIN {{clean_sales}} AS line
    ON line.store_id = intervals.store_id AND line.sku = intervals.sku
    AND sale_timestamp > from_time AND sale_timestamp <= to_time
WHERE to_time IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
