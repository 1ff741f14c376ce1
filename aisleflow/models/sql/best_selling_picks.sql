-- What recommendations have to beat: the unbought skus with the most buyers in the chain.
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, sku))::INTEGER AS pick_no, sku
FROM {{unbought_skus}}
QUALIFY pick_no <= 5
