WITH states AS (
    SELECT *, [email, device_type, home_location] AS state
    FROM (SELECT * FROM customers UNION ALL BY NAME SELECT * FROM account_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY delivered_at NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version,
    email, device_type, home_location, delivered_at AS valid_from,
    lead(delivered_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY delivered_at NULLS FIRST)
