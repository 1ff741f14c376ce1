SELECT sku, window_start, count(*) AS line_count, sum(sales_qty)::BIGINT AS units
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, sale_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{clean_sales}}
    WHERE sale_timestamp IS NOT NULL
)
GROUP BY 1, 2
