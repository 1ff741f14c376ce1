WITH earlier AS (
    SELECT store_id, sku, stock_level AS level_before
    FROM {{valid_counts}}
    WHERE landed_at < TIMESTAMP '2025-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY sku, store_id ORDER BY latest_snapshot_time DESC, landed_at DESC, stock_level
    ) = 1
)
SELECT store_id, sku,
    CASE WHEN stock_level >= 10 THEN 'cleared' WHEN level_before < 10 THEN 'continuing' ELSE 'opened' END AS change,
    level_before, stock_level AS level_after
FROM {{latest_inventory}} LEFT JOIN earlier USING (store_id, sku)
WHERE level_before < 10 OR stock_level < 10
