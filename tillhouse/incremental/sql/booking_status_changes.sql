SELECT
    CASE
        WHEN booking_id IN (SELECT booking_id FROM paid_orders) THEN 'paid'
        WHEN booking_id IN (SELECT booking_id FROM shop_orders) THEN 'unpaid'
        ELSE 'absent'
    END AS exported_as,
    payment_status, count(*) AS bookings, coalesce(sum(amount), 0) AS paid_before,
    coalesce(sum(total_amount) FILTER (payment_status = 'Success'), 0) AS paid_after
FROM deciding_updates
LEFT JOIN (SELECT booking_id, sum(total_amount) AS amount FROM paid_orders GROUP BY ALL)
    USING (booking_id)
GROUP BY 1, 2
