WITH documents AS (
    SELECT file_path, try_cast(decode(content) AS JSON) AS body
    FROM landing_files
    WHERE regexp_full_match(file_path, 'exports/([^_.][^/]*/)*baskets_[^/]*\.json') AND octet_length(content) > 0
),
baskets AS (
    SELECT file_path, unnest(if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [body])) AS record FROM documents
)
SELECT record ->> 'transaction_id' AS transaction_id, record ->> 'customer_id' AS customer_id,
    record ->> 'store_id' AS store_id, record ->> 'timestamp' AS "timestamp",
    record ->> '$.payload.payment_method' AS payment_method,
    try_cast(record ->> '$.payload.total' AS DOUBLE) AS total,
    CASE
        WHEN json_type(record, '$.payload.items') = 'ARRAY' THEN json_array_length(record, '$.payload.items')::INTEGER
    END AS item_count,
    file_path AS _source_file
FROM baskets
