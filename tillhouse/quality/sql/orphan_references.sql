SELECT entity, missing_id, count(*) AS line_count,
    count(*) FILTER (payment_status = 'Success') AS paid_lines
FROM (
    SELECT 'customer' AS entity, customer_id AS missing_id, payment_status
    FROM lines ANTI JOIN accounts USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, payment_status FROM lines ANTI JOIN products USING (product_id)
)
GROUP BY ALL
