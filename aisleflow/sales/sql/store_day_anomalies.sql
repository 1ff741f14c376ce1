WITH daily AS (
    SELECT store_id, sale_date, sum(sales_qty)::BIGINT AS units,
        median(units) OVER (PARTITION BY store_id) AS median_units
    FROM {{dated_lines}}
    GROUP BY 1, 2
)
SELECT *, median(abs(units - median_units)) OVER store AS spread, (units - median_units) / nullif(spread, 0) AS score
FROM daily
WINDOW store AS (PARTITION BY store_id)
QUALIFY count(*) OVER store >= 14 AND spread > 0 AND abs(units - median_units) > 5 * spread
