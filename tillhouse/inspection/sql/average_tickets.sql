SELECT customer_id, avg(total_amount) FILTER (payment_status = 'Success') AS avg_ticket
FROM lines GROUP BY ALL
