SELECT store_id, sku, min(latest_snapshot_time) AS started_at, ended_at,
    (epoch_us(ended_at) - epoch_us(min(latest_snapshot_time))) / 3.6e9 AS "hours",
    count(*) AS snapshots, min(stock_level) AS lowest_level
FROM (
    SELECT *,
        min(if(stock_level >= 10, latest_snapshot_time, NULL)) OVER (
            PARTITION BY store_id, sku ORDER BY latest_snapshot_time DESC
        ) AS ended_at
    FROM {{clean_inventory}}
)
WHERE stock_level < 10
GROUP BY store_id, sku, ended_at
