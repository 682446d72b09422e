SELECT booking_id, customer_id, total_amount,
    sum(quantity * item_price) - promo_amount + shipment_fee AS expected_amount,
    total_amount - expected_amount AS difference
FROM lines
GROUP BY order_no, booking_id, customer_id, total_amount, promo_amount, shipment_fee
HAVING count(*) = count(quantity * item_price) AND abs(difference) > 0.5
