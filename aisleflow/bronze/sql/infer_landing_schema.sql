SELECT feed, field_path,
    CASE
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        ELSE 'string'
    END AS data_type
FROM (
    SELECT feed, regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS field_path,
        nullif(node.type, 'NULL') AS kind
    FROM {{landed_records}} AS records, json_tree(records.record) AS node
)
GROUP BY 1, 2
HAVING count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) = 0
