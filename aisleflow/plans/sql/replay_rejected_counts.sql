WITH landing_lines AS (
    SELECT * REPLACE (regexp_replace(file_path, '/scanner(_raw[^/]*)$', '/inventory\1') AS file_path)
    FROM scanner_lines
    WHERE regexp_matches(file_path, '/scanner_raw[^/]*$')
), scans AS {{landed_counts}}, first_run AS (
    WITH raw_inventory AS (SELECT * FROM scans)
    SELECT *, 'run-1' AS _job_run_id FROM {{newest_counts}}
), second_run AS (
    WITH raw_inventory AS (
        SELECT * REPLACE (
            CASE
                WHEN length(snapshot_time) = 10 THEN snapshot_time || 'T00:00:00'
                WHEN snapshot_time[17] IN ('', 'Z', '+', '-') THEN snapshot_time[:16] || ':00' || snapshot_time[17:]
            END AS snapshot_time
        )
        FROM scans
    )
    SELECT *, 'run-2' AS _job_run_id FROM {{newest_counts}}
)
SELECT latest_snapshot_time, store_id, sku, stock_level, status,
    max(stock_level) FILTER (_job_run_id = 'run-1') OVER (PARTITION BY store_id, sku) AS previous_level, _job_run_id
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
QUALIFY row_number() OVER (PARTITION BY store_id, sku ORDER BY latest_snapshot_time DESC, _job_run_id DESC) = 1
