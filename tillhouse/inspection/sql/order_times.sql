SELECT booking_id, raw.created_at, raw.shipment_date_limit,
    typed.created_at AS ordered_at, typed.shipment_date_limit AS ship_by
FROM shop_orders AS typed
