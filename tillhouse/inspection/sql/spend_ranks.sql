SELECT customer_id, sum(if(payment_status = 'Success', total_amount, 0)) AS total_spent,
    (dense_rank() OVER (ORDER BY total_spent DESC NULLS LAST))::INTEGER AS customer_rank_by_revenue
FROM lines GROUP BY customer_id
