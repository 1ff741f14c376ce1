SELECT * EXCLUDE (is_source),
    CASE
        WHEN count(*) OVER shelf = 1 THEN if(is_source, 'inserted', 'untouched')
        ELSE if(is_source, 'updated', 'stale')
    END AS "action"
FROM (
    SELECT *, false AS is_source FROM {{opening_rows}}
    UNION ALL
    SELECT *, 'run-1', true FROM {{latest_inventory}}
)
WINDOW shelf AS (PARTITION BY sku, store_id)
QUALIFY row_number() OVER (PARTITION BY sku, store_id ORDER BY latest_snapshot_time DESC, is_source DESC) = 1
