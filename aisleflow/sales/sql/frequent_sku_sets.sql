WITH RECURSIVE members AS MATERIALIZED (SELECT transaction_id, sku FROM {{clean_sales}}),
total AS MATERIALIZED (SELECT count(DISTINCT transaction_id) AS baskets FROM members),
occurrences AS (
    SELECT transaction_id, [sku] AS skus FROM members
    UNION ALL
    SELECT transaction_id, list_append(skus, sku)
    FROM occurrences JOIN members USING (transaction_id)
    WHERE sku > skus[-1]
    QUALIFY count(*) OVER (PARTITION BY skus, sku) >= (SELECT greatest(5, baskets / 1000) FROM total)
)
SELECT array_to_string(skus, '|') AS sku_set, len(skus)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT baskets FROM total) AS support
FROM occurrences
WHERE len(skus) > 1
GROUP BY skus
