SELECT store_id, greatest(landed_at::DATE - sale_timestamp::DATE, 0)::INTEGER AS delay_days, count(*) AS line_count,
    sum(sales_qty)::BIGINT AS units,
    sum(line_count) OVER (PARTITION BY store_id ORDER BY delay_days)
        / sum(line_count) OVER (PARTITION BY store_id) AS landed_share
FROM {{surviving_lines}}
WHERE sale_timestamp IS NOT NULL
GROUP BY 1, 2
