SELECT product_id, booking_id, payment_status, quantity, total_amount, product_display_name
FROM products JOIN lines USING (product_id)
