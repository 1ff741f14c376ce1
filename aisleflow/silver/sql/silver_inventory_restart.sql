SELECT * EXCLUDE (landed_at)
FROM (
    SELECT * FROM {{opening_rows}}
    UNION ALL BY NAME
    SELECT *, if(landed_at < TIMESTAMP '2025-03-01', 'run-1', 'run-2') AS _job_run_id FROM {{valid_counts}}
)
QUALIFY row_number() OVER (
    PARTITION BY sku, store_id
    ORDER BY latest_snapshot_time DESC, landed_at DESC NULLS LAST, stock_level, status NULLS LAST
) = 1
