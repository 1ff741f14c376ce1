WITH daily AS (SELECT store_id, sku, sale_date, sum(sales_qty)::DOUBLE AS size FROM {{dated_lines}} GROUP BY 1, 2, 3),
spaced AS (
    SELECT *,
        sale_date - coalesce(lag(sale_date) OVER (PARTITION BY store_id, sku ORDER BY sale_date),
            min(sale_date) OVER () - 1)
            AS gap
    FROM daily
)
SELECT store_id, sku, count(*) AS selling_days,
    list_reduce(list(size ORDER BY sale_date), lambda smoothed, latest: 0.9 * smoothed + 0.1 * latest) AS smoothed_size,
    list_reduce(list(gap::DOUBLE ORDER BY sale_date), lambda smoothed, latest: 0.9 * smoothed + 0.1 * latest)
        AS smoothed_gap,
    smoothed_size / smoothed_gap AS daily_demand
FROM spaced
GROUP BY 1, 2
