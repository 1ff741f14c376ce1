SELECT store_id, week_start,
    (row_number() OVER (PARTITION BY store_id, week_start ORDER BY units DESC, sku))::INTEGER AS sales_rank,
    sku, units, revenue, units / sum(units) OVER (PARTITION BY store_id, week_start) AS unit_share
FROM (
    SELECT store_id, week_start, sku, sum(sales_qty)::BIGINT AS units, sum(sales_retail) AS revenue
    FROM {{dated_lines}}
    GROUP BY 1, 2, 3
)
QUALIFY sales_rank <= 5
