SELECT booking_id, update_id, delivered_at, payment_status, total_amount,
    first_delivered_at, ever_paid
FROM deciding_updates
JOIN (
    SELECT booking_id, min(delivered_at) AS first_delivered_at,
        count(*) FILTER (payment_status = 'Success') > 0 AS ever_paid
    FROM order_updates GROUP BY booking_id
) USING (booking_id)
