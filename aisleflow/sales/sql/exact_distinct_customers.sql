-- What the customer sketches estimate.
SELECT ['store_week', 'store', 'week', 'all'][grouping(store_id, week_start) + 1] AS grain, store_id, week_start,
    count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM {{dated_lines}}
GROUP BY CUBE (store_id, week_start)
