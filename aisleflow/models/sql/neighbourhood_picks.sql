-- The recommendations, found by scoring the whole catalogue for every customer.
SELECT customer_id, (row_number() OVER best_first)::INTEGER AS pick_no, sku
FROM {{unbought_skus}}
WINDOW best_first AS (
    PARTITION BY customer_id ORDER BY neighbours DESC NULLS LAST, if(neighbours IS NULL, buyers, 0) DESC, sku
)
QUALIFY pick_no <= 5
