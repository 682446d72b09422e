SELECT product_id, count(*) AS total_orders
FROM paid_lines WHERE product_id IS NOT NULL GROUP BY ALL
