-- The two carried keys ride along with the payment method, after which they also settle ties.
WITH raw_sales AS (
    SELECT * REPLACE (
        struct_pack(
            items := payload.items,
            payment_method := struct_pack(method := payload.payment_method, channel, coupon_code)
        ) AS payload
    )
    FROM {{landed_baskets}}
)
SELECT date_trunc('week', sale_timestamp)::DATE AS week_start, payment_method.channel AS channel,
    payment_method.coupon_code AS coupon_code, sum(sales_retail) AS revenue, sum(sales_qty)::BIGINT AS units,
    count(DISTINCT transaction_id) AS transactions
FROM {{surviving_lines}}
GROUP BY ALL
