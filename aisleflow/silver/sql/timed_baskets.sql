-- Raw baskets with their time text read as an instant.
SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at),
    CASE
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast("timestamp" AS TIMESTAMP)
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN timezone('UTC', try_cast("timestamp" AS TIMESTAMPTZ))
    END AS sale_timestamp
FROM raw_sales
