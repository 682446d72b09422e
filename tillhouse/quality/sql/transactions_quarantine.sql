SELECT booking_id, raw.customer_id, raw.created_at, raw.total_amount, product_metadata, reason
FROM (
    SELECT booking_id, raw, product_metadata, CASE
        WHEN coalesce(booking_id, '') = '' THEN 'no_booking_id'
        WHEN customer_id IS NULL THEN 'bad_customer_id'
        WHEN created_at IS NULL THEN 'bad_created_at'
        WHEN total_amount IS NULL THEN 'bad_total_amount'
        WHEN order_no NOT IN (SELECT order_no FROM lines) THEN 'no_lines'
        WHEN order_no IN (
            SELECT order_no FROM lines
            WHERE product_id IS NULL OR quantity IS NULL OR item_price IS NULL
        ) THEN 'incomplete_line'
        WHEN order_no IN (SELECT order_no FROM lines WHERE quantity < 0 OR item_price < 0)
            THEN 'negative_line'
    END AS reason
    FROM shop_orders
)
WHERE reason IS NOT NULL
