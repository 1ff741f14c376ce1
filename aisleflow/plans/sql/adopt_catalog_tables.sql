WITH legacy_lines AS (
    WITH raw_sales AS (SELECT * FROM main.raw_sales WHERE timezone('UTC', landed_at) < TIMESTAMP '2025-03-01')
    SELECT *, 'legacy' AS _job_run_id FROM {{clean_sales}}
), new_lines AS (
    WITH raw_sales AS (SELECT * FROM main.raw_sales WHERE timezone('UTC', landed_at) >= TIMESTAMP '2025-03-01')
    SELECT *, 'run-1' AS _job_run_id FROM {{clean_sales}}
), lines AS (
    SELECT * FROM legacy_lines UNION ALL SELECT * FROM new_lines
), stock AS (
    SELECT store_id, stock_level, if(action IN ('inserted', 'updated'), 'run-1', 'legacy') AS _job_run_id
    FROM {{merge_inventory_batch}}
), all_rows (table_name, store_id, _job_run_id, units) AS (
    SELECT 'silver_sales', store_id, _job_run_id, sales_qty FROM lines
    UNION ALL
    SELECT 'silver_inventory', store_id, _job_run_id, stock_level FROM stock
    UNION ALL
    SELECT 'gold_daily_sales', store_id, 'run-1', sum(sales_qty) FROM lines GROUP BY store_id, sale_timestamp::DATE
    UNION ALL
    SELECT 'gold_low_stock_alerts', store_id, 'run-1', stock_level FROM stock WHERE stock_level < 10
)
SELECT table_name, store_id, _job_run_id, count(*) AS row_count, sum(units)::BIGINT AS units, false AS has_note
FROM all_rows
GROUP BY ALL
