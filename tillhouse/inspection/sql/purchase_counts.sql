SELECT customer_id, count(*) FILTER (payment_status = 'Success') AS total_orders
FROM lines GROUP BY ALL
