SELECT customer_id, first_join_date,
    (DATE '2026-02-26' - first_join_date)::INTEGER AS customer_lifetime_days
FROM accounts
