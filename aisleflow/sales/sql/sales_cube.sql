SELECT grouping(store_id, week_start, payment_method)::INTEGER AS total_level, store_id, week_start, payment_method,
    sum(sales_retail) AS revenue, sum(sales_qty)::BIGINT AS units, count(DISTINCT transaction_id) AS transactions
FROM {{dated_lines}}
GROUP BY CUBE (store_id, week_start, payment_method)
HAVING count(*) > 0
