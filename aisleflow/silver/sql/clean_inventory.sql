SELECT * EXCLUDE (landed_at)
FROM {{valid_counts}}
QUALIFY row_number() OVER (
    PARTITION BY sku, store_id, latest_snapshot_time ORDER BY landed_at DESC, stock_level, status NULLS LAST
) = 1
