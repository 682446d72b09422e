SELECT product_id, sum(quantity)::BIGINT AS total_quantity_sold, sum(total_amount) AS total_revenue
FROM paid_lines WHERE product_id IS NOT NULL GROUP BY ALL
