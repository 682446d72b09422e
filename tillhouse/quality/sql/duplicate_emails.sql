SELECT email, count(DISTINCT [customer_id]) AS customer_count
FROM accounts GROUP BY email HAVING customer_count > 1
