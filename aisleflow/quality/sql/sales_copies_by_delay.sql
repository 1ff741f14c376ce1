WITH copies AS (
    SELECT epoch_us(landed_at) - min(epoch_us(landed_at)) OVER (PARTITION BY transaction_id, sku) AS micros
    FROM {{valid_lines}}
    QUALIFY micros > 0
)
SELECT micros // 86400000000 AS delay_days, count(*) AS copies,
    (sum(count(*)) OVER (ORDER BY delay_days DESC))::BIGINT AS this_late_or_later
FROM copies
GROUP BY 1
