-- What customers are segmented by.
SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
    count(DISTINCT transaction_id) AS transactions, sum(sales_retail) AS spend
FROM {{dated_lines}}
GROUP BY 1
