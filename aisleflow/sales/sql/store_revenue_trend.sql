WITH daily AS (SELECT store_id, sale_date AS sold_on, sum(sales_retail) AS amount FROM {{dated_lines}} GROUP BY 1, 2),
calendar AS (
    SELECT store_id, unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY 1
)
SELECT store_id, sale_date, sum(if(sale_date = sold_on, amount, 0)) AS revenue,
    sum(if(sale_date - sold_on BETWEEN 0 AND 6, amount, 0)) AS revenue_7d,
    sum(if(sale_date - sold_on BETWEEN 7 AND 13, amount, 0)) AS previous_7d,
    revenue_7d / nullif(previous_7d, 0) AS week_ratio
FROM calendar JOIN daily USING (store_id)
GROUP BY 1, 2
