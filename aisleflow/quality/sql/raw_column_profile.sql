SELECT feed, column_name, date_trunc('week', timezone('UTC', landed_at))::DATE AS week_start, count(*) AS value_count,
    count(*) - count(text) AS null_count, count(*) FILTER (text = '') AS empty_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length
FROM (
    SELECT 'sales' AS feed, landed_at,
        unnest(['transaction_id', 'customer_id', 'store_id', 'timestamp', 'payment_method']) AS column_name,
        unnest([transaction_id, customer_id, store_id, "timestamp", payload.payment_method]) AS text
    FROM raw_sales
    UNION ALL
    SELECT 'sales', landed_at, 'sku', unnest(payload.items).sku FROM raw_sales
    UNION ALL
    SELECT 'inventory', landed_at, unnest(['snapshot_time', 'store_id', 'sku', 'status']),
        unnest([snapshot_time, store_id, sku, status])
    FROM raw_inventory
)
GROUP BY 1, 2, 3
