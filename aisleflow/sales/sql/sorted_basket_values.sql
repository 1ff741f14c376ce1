-- The values whose quantiles are estimated, per store and for the chain.
SELECT store_id, list(value ORDER BY value) AS basket_values
FROM (SELECT store_id, sum(sales_retail) AS value FROM {{dated_lines}} GROUP BY store_id, transaction_id)
GROUP BY ROLLUP (store_id)
