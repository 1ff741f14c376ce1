SELECT store_id, sale_timestamp::DATE AS sale_date, sum(sales_retail) AS total_revenue,
    sum(sales_qty)::BIGINT AS units_sold, max(landed_at) AS last_landed_at
FROM {{surviving_lines}}
GROUP BY 1, 2
