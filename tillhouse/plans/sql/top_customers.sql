SELECT * FROM customer_mart ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST LIMIT 50
