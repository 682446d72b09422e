SELECT 'paid_orders' AS stage, count(*) AS row_count, coalesce(sum(total_amount), 0) AS amount
FROM paid_orders
UNION ALL
SELECT 'orders_with_lines', count(*), coalesce(sum(total_amount), 0)
FROM paid_orders SEMI JOIN lines USING (order_no)
UNION ALL
SELECT 'lines', count(*), coalesce(sum(total_amount), 0) FROM paid_lines
UNION ALL
SELECT 'customer_mart', count(*), coalesce(sum(total_amount), 0)
FROM paid_lines SEMI JOIN accounts USING (customer_id)
UNION ALL
SELECT 'known_product_lines', count(*), coalesce(sum(total_amount), 0)
FROM paid_lines SEMI JOIN products USING (product_id)
UNION ALL
SELECT 'product_mart', count(*), coalesce(sum(total_amount), 0)
FROM paid_lines JOIN products USING (product_id)
