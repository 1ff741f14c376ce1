WITH counts AS (SELECT *, latest_snapshot_time::DATE AS counted_on FROM {{clean_inventory}}),
calendar AS (
    SELECT store_id, sku,
        unnest(generate_series(first_date, (SELECT max(counted_on) FROM counts), INTERVAL 1 DAY))::DATE AS stock_date
    FROM (SELECT store_id, sku, min(counted_on) AS first_date FROM counts GROUP BY 1, 2)
)
SELECT store_id, sku, stock_date, arg_max(stock_level, latest_snapshot_time) AS stock_level,
    (stock_date - max(counted_on))::INTEGER AS age_days, arg_max(stock_level, latest_snapshot_time) < 10 AS is_low
FROM calendar JOIN counts USING (store_id, sku)
WHERE counted_on <= stock_date
GROUP BY 1, 2, 3
