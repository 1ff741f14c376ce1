-- The inventory files' records in the shape of raw_inventory.
SELECT record ->> 'snapshot_time' AS snapshot_time, record ->> 'store_id' AS store_id, record ->> 'sku' AS sku,
    try_cast(regexp_extract(record ->> 'stock_level', '^-?\d+$') AS BIGINT) AS stock_level,
    record ->> 'status' AS status, file_path AS source_file, landed_at
FROM {{landed_records}}
WHERE feed = 'inventory'
