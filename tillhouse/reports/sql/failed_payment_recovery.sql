SELECT failure.booking_id, failure.customer_id, failure.created_at AS failed_at,
    failure.total_amount AS failed_amount,
    payment.created_at AS recovered_at, payment.booking_id AS recovery_booking_id
FROM shop_orders AS failure
LEFT JOIN paid_orders AS payment
    ON payment.customer_id = failure.customer_id
    AND payment.created_at > failure.created_at
    AND payment.created_at <= failure.created_at + INTERVAL 24 HOUR
WHERE failure.payment_status = 'Failed'
    AND failure.customer_id IS NOT NULL AND failure.created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY failure.order_no ORDER BY payment.created_at, payment.booking_id
) = 1
