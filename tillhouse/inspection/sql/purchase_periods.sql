SELECT customer_id,
    min(created_at) FILTER (payment_status = 'Success') AS first_purchase_date,
    max(created_at) FILTER (payment_status = 'Success') AS last_purchase_date
FROM lines GROUP BY ALL
