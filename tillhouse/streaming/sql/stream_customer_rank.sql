SELECT customer_id, total_orders, coalesce(total_spent, 0) AS total_spent, avg_ticket,
    first_purchase_date, last_purchase_date,
    (dense_rank() OVER (ORDER BY coalesce(total_spent, 0) DESC))::INTEGER
        AS customer_rank_by_revenue
FROM customer_mart WHERE customer_id IS NOT NULL
