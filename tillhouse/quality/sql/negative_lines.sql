SELECT booking_id, customer_id, created_at, product_id, quantity, item_price,
    coalesce(quantity < 0, false) AS negative_quantity,
    coalesce(item_price < 0, false) AS negative_price
FROM lines WHERE quantity < 0 OR item_price < 0
