-- The shelf counts under a fixed schema and the keys that don't fit it, without the rescued JSON text itself.
SELECT record ->> 'snapshot_time' AS snapshot_time, record ->> 'store_id' AS store_id, record ->> 'sku' AS sku,
    if(level_fits, try_cast(record ->> 'stock_level' AS BIGINT), NULL) AS stock_level,
    record ->> 'status' AS status, record IS NULL AS malformed,
    nullif(array_to_string(list_sort(list_filter(
        json_keys(record),
        lambda name: name NOT IN ('snapshot_time', 'store_id', 'sku', 'status')
            AND NOT (name = 'stock_level' AND level_fits)
    )), ','), '') AS rescued_keys,
    file_path AS _source_file
FROM (SELECT *, json_type(record, '$.stock_level') IN ('BIGINT', 'UBIGINT', 'NULL') AS level_fits
    FROM {{landed_records}})
WHERE feed = 'inventory'
