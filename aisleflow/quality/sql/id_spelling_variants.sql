WITH ids (column_name, spelling) AS (
    SELECT 'store_id', store_id FROM raw_sales
    UNION ALL SELECT 'customer_id', customer_id FROM raw_sales
    UNION ALL SELECT 'sku', sku FROM {{sales_lines}}
    UNION ALL SELECT 'store_id', store_id FROM raw_inventory
    UNION ALL SELECT 'sku', sku FROM raw_inventory
),
spellings AS (
    SELECT column_name, spelling, count(*) AS uses,
        upper(regexp_replace(regexp_replace(spelling, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\p{Pd}', '-', 'g')) AS plain
    FROM ids
    WHERE spelling IS NOT NULL
    GROUP BY 1, 2
)
SELECT column_name, spelling, uses, first(spelling) OVER alike AS usual_spelling, first(uses) OVER alike AS usual_uses
FROM spellings
WINDOW alike AS (PARTITION BY column_name, plain ORDER BY uses DESC, spelling <> plain, spelling)
QUALIFY spelling <> usual_spelling
