SELECT customer_id, count(*) AS row_count FROM accounts GROUP BY ALL HAVING row_count > 1
