SELECT record ->> 'transaction_id' AS transaction_id, record ->> 'channel' AS channel,
    try_cast(record ->> 'loyalty_points' AS BIGINT) AS loyalty_points,
    record ->> '$.payload.coupon_code' AS coupon_code,
    coalesce(list_count(json_extract_string(record, '$.payload.items[*].discount')), 0)::INTEGER AS discounted_items,
    file_path AS _source_file, run_by_landing AS _job_run_id
FROM {{landed_records}}
WHERE feed = 'sales'
