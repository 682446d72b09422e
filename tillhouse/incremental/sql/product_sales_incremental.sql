SELECT product_id, product_display_name AS product,
    sum(quantity)::BIGINT AS total_quantity_sold, sum(total_amount) AS total_revenue,
    count(*) AS total_orders, gender, master_category AS category, sub_category, article_type
FROM corrected_lines JOIN products USING (product_id)
WHERE payment_status = 'Success'
GROUP BY ALL
