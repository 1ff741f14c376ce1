SELECT store_id, sale_timestamp::DATE AS sale_date, sum(sales_retail) AS total_revenue,
    sum(sales_qty)::BIGINT AS units_sold, (sum(sales_qty) FILTER (is_early))::BIGINT AS previous_units,
    CASE WHEN bool_and(is_early) THEN 'unchanged' WHEN bool_or(is_early) THEN 'restated' ELSE 'new' END AS change,
    if(bool_and(is_early), 'run-1', 'run-2') AS _job_run_id
FROM (SELECT *, landed_at < TIMESTAMP '2025-03-01' AS is_early FROM {{surviving_lines}})
GROUP BY 1, 2
