WITH lapsed AS (
    SELECT customer_id
    FROM raw_sales
    WHERE customer_id IS NOT NULL
    GROUP BY 1
    HAVING max(epoch_us(landed_at)) < (SELECT max(epoch_us(landed_at)) FROM raw_sales) - 60 * 86400000000
),
stored AS (
    SELECT 'bronze_sales' AS table_name, customer_id, NULL AS sales_qty FROM raw_sales
    UNION ALL
    SELECT 'silver_sales', customer_id, sales_qty FROM {{clean_sales}}
)
SELECT table_name, if(customer_id IN (FROM lapsed), 'ERASED', customer_id) AS customer_id, count(*) AS row_count,
    sum(sales_qty)::BIGINT AS units
FROM stored
GROUP BY 1, 2
