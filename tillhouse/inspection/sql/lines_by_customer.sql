SELECT customer_id, name, booking_id, payment_status, quantity, total_amount
FROM customers LEFT JOIN lines USING (customer_id)
