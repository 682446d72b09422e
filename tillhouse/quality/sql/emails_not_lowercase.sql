SELECT DISTINCT customer_id, email FROM accounts WHERE email != lower(email)
