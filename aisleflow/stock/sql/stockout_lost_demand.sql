SELECT store_id, sku,
    sum(if(opening_level = 0, micros, 0)) / 8.64e10 AS empty_days,
    sum(if(opening_level > 0, micros, 0)) / 8.64e10 AS stocked_days,
    sum(if(opening_level = 0, units_sold, 0))::BIGINT AS empty_units,
    sum(if(opening_level > 0, units_sold, 0))::BIGINT AS stocked_units,
    stocked_units * empty_days / nullif(stocked_days, 0) AS expected_units
FROM (SELECT *, epoch_us(to_time) - epoch_us(from_time) AS micros FROM {{stock_movements}})
GROUP BY 1, 2
HAVING min(opening_level) = 0
