SELECT feed, store_id, count(*) AS records,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(lag) AS max_lag, count(*) FILTER (lag > 86400) AS late_records
FROM (
    SELECT feed, store_id, floor((epoch_us(landed_at) - epoch_us(happened_at)) / 1e6)::BIGINT AS lag
    FROM (
        SELECT 'sales' AS feed, store_id, landed_at, sale_timestamp AS happened_at FROM {{timed_baskets}}
        UNION ALL
        SELECT 'inventory', store_id, landed_at, latest_snapshot_time FROM {{timed_counts}}
    )
    WHERE happened_at IS NOT NULL
)
GROUP BY 1, 2
