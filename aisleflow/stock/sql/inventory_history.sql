WITH marked AS (
    SELECT *,
        stock_level IS DISTINCT FROM lag(stock_level) OVER shelf
            OR status IS DISTINCT FROM lag(status) OVER shelf AS starts
    FROM {{clean_inventory}}
    WINDOW shelf AS (PARTITION BY store_id, sku ORDER BY latest_snapshot_time)
),
periods AS (
    SELECT store_id, sku, min(latest_snapshot_time) AS valid_from, stock_level, status, count(*) AS snapshots
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY store_id, sku ORDER BY latest_snapshot_time) AS number
        FROM marked)
    GROUP BY store_id, sku, number, stock_level, status
)
SELECT store_id, sku, valid_from, lead(valid_from) OVER (PARTITION BY store_id, sku ORDER BY valid_from) AS valid_to,
    stock_level, status, snapshots, valid_to IS NULL AS is_current
FROM periods
