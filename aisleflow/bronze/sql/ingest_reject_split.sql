SELECT outcome, if(outcome = 'accepted', record ->> 'transaction_id', NULL) AS transaction_id,
    if(outcome = 'accepted', NULL, line_text) AS raw_line, file_path AS _source_file
FROM (
    SELECT *,
        CASE
            WHEN record IS NULL THEN 'malformed'
            WHEN json_type(record, '$.payload') NOT IN ('OBJECT', 'NULL')
                OR json_type(record, '$.payload.items') NOT IN ('ARRAY', 'NULL')
                OR json_type(record, '$.payload.total') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                OR NOT list_has_all(['OBJECT', 'NULL'], json_type(record, '$.payload.items[*]'))
                OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(record, '$.payload.items[*].qty'))
                OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                    json_type(record, '$.payload.items[*].price'))
                THEN 'wrong_type'
            ELSE 'accepted'
        END AS outcome
    FROM {{landed_records}}
    WHERE feed = 'sales'
)
