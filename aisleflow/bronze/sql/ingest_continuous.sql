SELECT source_file AS _source_file, count(*) AS row_count, sum(stock_level)::BIGINT AS stock_total
FROM {{landed_counts}}
GROUP BY 1
