WITH raw_sales AS {{landed_baskets}}, raw_inventory AS {{landed_counts}}
SELECT table_name, _job_run_id, count(*) AS row_count, sum(units)::BIGINT AS units
FROM (
    SELECT 'bronze_' || feed AS table_name, run_by_landing AS _job_run_id, NULL::BIGINT AS units FROM {{landed_records}}
    UNION ALL
    SELECT 'silver_sales', _job_run_id, sales_qty FROM {{silver_sales_restart}}
    UNION ALL
    SELECT 'silver_inventory', if(landed_at < TIMESTAMP '2025-03-01', 'run-1', 'run-2'), stock_level
        FROM {{newest_counts}}
    UNION ALL
    SELECT 'gold_daily_sales', 'run-3', units_sold FROM {{gold_daily_sales}}
    UNION ALL
    SELECT 'gold_low_stock_alerts', 'run-3', stock_level FROM {{gold_low_stock_alerts}}
)
GROUP BY 1, 2
