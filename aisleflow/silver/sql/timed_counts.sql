-- Raw shelf counts with their time text read as an instant.
SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at),
    CASE
        WHEN regexp_full_match(snapshot_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(snapshot_time AS TIMESTAMP)
        WHEN regexp_full_match(
            snapshot_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
        )
            THEN timezone('UTC', try_cast(snapshot_time AS TIMESTAMPTZ))
    END AS latest_snapshot_time
FROM raw_inventory
