SELECT product_id, count(*) AS row_count FROM products GROUP BY ALL HAVING row_count > 1
