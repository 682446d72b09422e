SELECT update_id, email FROM customer_updates WHERE email != lower(email)
