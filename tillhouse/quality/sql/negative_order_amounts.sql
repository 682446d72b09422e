SELECT booking_id, total_amount, promo_amount, shipment_fee,
    coalesce(total_amount < 0, false) AS negative_total,
    coalesce(promo_amount < 0, false) AS negative_promo,
    coalesce(shipment_fee < 0, false) AS negative_fee
FROM shop_orders WHERE least(total_amount, promo_amount, shipment_fee) < 0
