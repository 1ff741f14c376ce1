WITH baskets AS (
    SELECT *,
        lag(sale_timestamp) OVER (PARTITION BY customer_id, store_id ORDER BY sale_timestamp)
            < sale_timestamp - INTERVAL 30 MINUTE AS after_pause
    FROM {{timed_baskets}}
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_timestamp IS NOT NULL
)
SELECT customer_id, store_id, min(sale_timestamp) AS visit_start, max(sale_timestamp) AS visit_end,
    count(DISTINCT transaction_id) AS transactions
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id, store_id ORDER BY sale_timestamp) AS visit
    FROM baskets
)
GROUP BY customer_id, store_id, visit
