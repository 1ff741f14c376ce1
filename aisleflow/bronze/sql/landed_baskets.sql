-- The sales files' records in the shape of raw_sales, and two keys that only later files bring.
SELECT record ->> 'transaction_id' AS transaction_id, record ->> 'customer_id' AS customer_id,
    record ->> 'store_id' AS store_id, record ->> 'timestamp' AS "timestamp",
    struct_pack(
        items := list_transform(
            json_extract(record, '$.payload.items[*]'),
            lambda item: struct_pack(
                price := try_cast(json_extract_string(item, '$.price') AS DOUBLE),
                qty := try_cast(regexp_extract(json_extract_string(item, '$.qty'), '^-?\d+$') AS BIGINT),
                sku := json_extract_string(item, '$.sku')
            )
        ),
        payment_method := record ->> '$.payload.payment_method'
    ) AS payload,
    file_path AS source_file, landed_at,
    record ->> 'channel' AS channel, record ->> '$.payload.coupon_code' AS coupon_code
FROM {{landed_records}}
WHERE feed = 'sales'
