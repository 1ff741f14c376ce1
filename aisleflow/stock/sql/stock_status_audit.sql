SELECT store_id, count(*) AS shelves, count(*) FILTER (stock_level < 10) AS low_shelves,
    count(*) FILTER (latest_snapshot_time < newest - INTERVAL 336 HOUR) AS stale_shelves,
    count(*) FILTER (status = expected) AS agreeing,
    count(*) FILTER (status <> expected AND status IN ('IN_STOCK', 'LOW_STOCK', 'OUT_OF_STOCK')) AS contradicting,
    count(*) FILTER (status = 'DAMAGED') AS damaged,
    count(*) FILTER (status IS NULL OR status NOT IN ('IN_STOCK', 'LOW_STOCK', 'OUT_OF_STOCK', 'DAMAGED'))
        AS unknown_status
FROM (
    SELECT *, max(latest_snapshot_time) OVER (PARTITION BY store_id) AS newest,
        CASE WHEN stock_level = 0 THEN 'OUT_OF_STOCK' WHEN stock_level < 10 THEN 'LOW_STOCK' ELSE 'IN_STOCK' END
            AS expected
    FROM {{latest_inventory}}
)
GROUP BY 1
