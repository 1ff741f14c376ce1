SELECT record ->> 'transaction_id' AS transaction_id, record ->> 'customer_id' AS customer_id,
    record ->> 'store_id' AS store_id, record ->> 'timestamp' AS "timestamp",
    record ->> '$.payload.payment_method' AS payment_method,
    try_cast(record ->> '$.payload.total' AS DOUBLE) AS total,
    CASE
        WHEN json_type(record, '$.payload.items') = 'ARRAY' THEN json_array_length(record, '$.payload.items')::INTEGER
    END AS item_count,
    file_path AS _source_file, 'run-1' AS _job_run_id
FROM {{landed_records}}
WHERE feed = 'sales'
