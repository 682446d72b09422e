SELECT customers.*, source_rows
FROM customers
JOIN (SELECT customer_id AS id, count(*) AS source_rows FROM accounts GROUP BY ALL)
    ON customer_id IS NOT DISTINCT FROM id
