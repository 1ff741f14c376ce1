SELECT sku, sum(units_sold)::BIGINT AS units_sold,
    sum((opening_level / 2 + closing_level / 2) * (epoch_us(to_time) - epoch_us(from_time)) / 8.64e10) AS unit_days,
    unit_days / nullif(sum(units_sold), 0) AS days_of_supply,
    365 * sum(units_sold) / nullif(unit_days, 0) AS turns_per_year
FROM {{stock_movements}}
GROUP BY 1
