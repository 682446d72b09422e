SELECT customer_id, count(order_no) AS total_orders, coalesce(sum(total_amount), 0) AS total_spent,
    avg(total_amount) AS avg_ticket,
    min(created_at) AS first_purchase_date, max(created_at) AS last_purchase_date,
    (dense_rank() OVER (ORDER BY total_spent DESC))::INTEGER AS customer_rank_by_revenue
FROM customers
LEFT JOIN (SELECT * FROM paid_orders SEMI JOIN lines USING (order_no)) USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
