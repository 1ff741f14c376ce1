SELECT store_id, previous + 1 AS gap_start, active - 1 AS gap_end, (active - previous - 1)::INTEGER AS missing_days
FROM (
    SELECT *, lag(active) OVER (PARTITION BY store_id ORDER BY active) AS previous
    FROM (SELECT DISTINCT store_id, sale_timestamp::DATE AS active FROM {{timed_baskets}})
    WHERE store_id IS NOT NULL AND active IS NOT NULL
)
WHERE active - previous > 1
