SELECT placed.update_id, booking_id, placed.customer_id, created_at,
    if(known.update_id IS NULL, exported.home_location, known.home_location) AS home_location,
    CASE
        WHEN known.update_id IS NOT NULL THEN 'update'
        WHEN exported.customer_id IS NOT NULL THEN 'export'
        ELSE 'unknown'
    END AS home_source
FROM order_updates AS placed
LEFT JOIN account_updates AS known
    ON known.customer_id = placed.customer_id AND known.delivered_at <= created_at
LEFT JOIN (
    SELECT customer_id, min(home_location) AS home_location FROM accounts GROUP BY ALL
) AS exported ON exported.customer_id = placed.customer_id
QUALIFY row_number() OVER (
    PARTITION BY placed.update_id ORDER BY known.delivered_at DESC, known.update_id DESC
) = 1
