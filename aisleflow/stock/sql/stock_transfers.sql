WITH stock AS {{latest_inventory}},
needs AS (
    SELECT sku, store_id AS to_store, 10 - stock_level AS need,
        sum(need) OVER (PARTITION BY sku ORDER BY stock_level, store_id) AS needed
    FROM stock
    WHERE stock_level < 10
),
offers AS (
    SELECT sku, store_id AS from_store, stock_level - 30 AS offer,
        sum(offer) OVER (PARTITION BY sku ORDER BY stock_level DESC, store_id) AS offered
    FROM stock
    WHERE stock_level > 30
)
SELECT sku, from_store, to_store, (least(needed, offered) - greatest(needed - need, offered - offer))::BIGINT AS units
FROM needs JOIN offers USING (sku)
WHERE units > 0
