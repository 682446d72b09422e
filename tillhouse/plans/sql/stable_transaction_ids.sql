SELECT row_number() OVER (ORDER BY created_at, booking_id, customer_id) AS transaction_id,
    created_at, booking_id, customer_id
FROM shop_orders
