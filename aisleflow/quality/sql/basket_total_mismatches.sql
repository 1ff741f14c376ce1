SELECT source_file, transaction_id, store_id, total, round(summed, 2) AS item_sum,
    round(total - summed, 2) AS difference
FROM (
    SELECT *, payload.total AS total,
        list_sum(list_sort(list_transform(payload.items, lambda item: item.qty * item.price))) AS summed
    FROM raw_sales
    WHERE isfinite(payload.total)
        AND list_bool_and(list_transform(payload.items,
            lambda item: (item.qty IS NOT NULL AND isfinite(item.price)) IS TRUE))
)
WHERE abs(total - summed) > 0.005
