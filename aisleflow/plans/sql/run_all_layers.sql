WITH raw_sales AS {{landed_baskets}}, raw_inventory AS {{landed_counts}}
SELECT gold_table, store_id, sale_date, total_revenue, units_sold, sku, latest_snapshot_time, stock_level, status,
    _job_run_id
FROM (
    SELECT 'daily_sales' AS gold_table, * FROM {{gold_daily_sales}}
    UNION ALL BY NAME
    SELECT 'low_stock_alerts' AS gold_table, * FROM {{gold_low_stock_alerts}}
)
