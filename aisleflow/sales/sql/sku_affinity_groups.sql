WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([sku_a, sku_b]) AS sku, unnest([sku_b, sku_a]) AS neighbour
    FROM {{sku_pair_affinity}}
    WHERE 10 * together >= baskets_a + baskets_b - together
),
reach AS (
    SELECT DISTINCT sku, sku AS reached FROM {{clean_sales}}
    UNION
    SELECT reach.sku, neighbour FROM reach JOIN links ON reached = links.sku
)
SELECT sku, min(reached) AS group_sku, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.sku = reach.sku) AS links
FROM reach
GROUP BY sku
