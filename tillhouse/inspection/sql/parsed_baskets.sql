SELECT booking_id, to_json(list_transform(items, lambda item: {
    'product_id': TRY_CAST(regexp_extract(item -> 'product_id', '^-?\d+$') AS BIGINT),
    'quantity': TRY_CAST(regexp_extract(item -> 'quantity', '^-?\d+$') AS INTEGER),
    'item_price': TRY_CAST(regexp_extract(item -> 'item_price', '^-?\d+$') AS BIGINT)
}))::VARCHAR AS basket
FROM shop_orders
