SELECT * EXCLUDE (update_id, delivered_at), update_id AS last_update_id
FROM (SELECT * FROM customers UNION ALL BY NAME SELECT * FROM account_updates)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY delivered_at DESC NULLS LAST, update_id DESC
) = 1
