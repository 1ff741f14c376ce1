SELECT store_id, landed_at::DATE AS landed_date,
    count(*) FILTER (kind = 'basket') AS baskets,
    count(*) FILTER (kind = 'line') AS raw_lines,
    count(*) FILTER (kind = 'line') - count(*) FILTER (kind = 'valid') AS invalid_lines,
    count(*) FILTER (kind = 'valid') - count(*) FILTER (kind = 'kept') AS duplicate_lines,
    count(*) FILTER (kind = 'kept') AS kept_lines,
    coalesce(sum(sales_qty) FILTER (kind = 'kept'), 0)::BIGINT AS kept_units,
    coalesce(sum(sales_retail) FILTER (
        kind = 'line' AND customer_id IS NULL AND transaction_id IS NOT NULL AND sku IS NOT NULL AND sales_qty > 0
        AND unit_price >= 0 AND isfinite(unit_price)
    ), 0) AS anonymous_revenue
FROM (
    SELECT 'basket' AS kind, store_id, landed_at FROM {{timed_baskets}}
    UNION ALL BY NAME SELECT 'line' AS kind, * FROM {{sales_lines}}
    UNION ALL BY NAME SELECT 'valid' AS kind, * FROM {{valid_lines}}
    UNION ALL BY NAME SELECT 'kept' AS kind, * FROM {{surviving_lines}}
)
GROUP BY 1, 2
