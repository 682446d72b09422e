SELECT product_id, product, coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
    coalesce(sum(quantity * item_price), 0) AS total_revenue,
    count(DISTINCT order_no) AS total_orders, count(DISTINCT customer_id) AS buyers
FROM paid_lines JOIN catalogue USING (product_id)
GROUP BY ALL
