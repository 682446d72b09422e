SELECT booking_id, product_id, quantity, item_price::BIGINT AS item_price FROM lines
