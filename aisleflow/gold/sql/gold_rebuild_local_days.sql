SELECT store_id, timezone('America/New_York', timezone('UTC', sale_timestamp))::DATE AS business_date,
    sum(sales_retail) AS total_revenue, sum(sales_qty)::BIGINT AS units_sold,
    count(DISTINCT transaction_id) AS transactions, 'run-2' AS _job_run_id
FROM {{clean_sales}}
GROUP BY 1, 2
