SELECT booking_id,
    to_json(struct_pack(product_id, quantity, item_price := item_price::BIGINT))::VARCHAR AS item
FROM lines
