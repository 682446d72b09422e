SELECT DISTINCT payment_method, payment_status FROM raw_transactions
