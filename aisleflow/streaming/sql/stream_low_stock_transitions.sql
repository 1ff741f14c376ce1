WITH counts AS {{valid_counts}},
after_delivery AS (
    SELECT store_id, sku, delivered_at, latest_snapshot_time, stock_level
    FROM (SELECT DISTINCT store_id, sku, landed_at AS delivered_at FROM counts) JOIN counts USING (store_id, sku)
    WHERE landed_at <= delivered_at
    QUALIFY row_number() OVER (
        PARTITION BY store_id, sku, delivered_at ORDER BY latest_snapshot_time DESC, landed_at DESC, stock_level
    ) = 1
)
SELECT store_id, sku, delivered_at AS landed_at, if(stock_level < 10, 'opened', 'cleared') AS "event",
    latest_snapshot_time, stock_level
FROM after_delivery
QUALIFY (stock_level < 10) <> lag(stock_level < 10, 1, false) OVER (PARTITION BY store_id, sku ORDER BY delivered_at)
