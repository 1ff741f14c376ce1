WITH spans AS (
    SELECT store_id, stock_level, latest_snapshot_time AS since,
        coalesce(lead(since) OVER (PARTITION BY store_id, sku ORDER BY since), max(since) OVER ()) AS until
    FROM {{clean_inventory}}
),
pieces AS (
    SELECT store_id, stock_level, monday,
        (epoch_us(least(until, monday + INTERVAL 7 DAY)) - epoch_us(greatest(since, monday))) / 3.6e9 AS hours
    FROM (SELECT *, unnest(generate_series(date_trunc('week', since), until, INTERVAL 7 DAY)) AS monday FROM spans)
)
SELECT store_id, monday::DATE AS week_start, sum(hours) AS shelf_hours,
    sum(if(stock_level = 0, hours, 0)) AS empty_hours, sum(if(stock_level < 10, hours, 0)) AS low_hours,
    1 - empty_hours / shelf_hours AS availability
FROM pieces
WHERE hours > 0
GROUP BY 1, 2
