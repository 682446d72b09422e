SELECT customer_id, sum(if(payment_status = 'Success', total_amount, 0)) AS total_spent
FROM lines GROUP BY ALL
