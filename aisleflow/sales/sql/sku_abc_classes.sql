SELECT sku, revenue, revenue_rank, reached / nullif(whole, 0) AS cumulative_share,
    CASE WHEN 100 * (reached - cents) < 80 * whole THEN 'A'
        WHEN 100 * (reached - cents) < 95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(cents) OVER ranking AS reached, sum(cents) OVER () AS whole
    FROM (SELECT sku, round(sum(sales_retail), 2) AS revenue, (100 * revenue)::HUGEINT AS cents
        FROM {{dated_lines}} GROUP BY 1)
    WINDOW ranking AS (ORDER BY revenue DESC, sku)
)
