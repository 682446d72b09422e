SELECT product_id, product, category, count(order_no) AS unpaid_lines,
    max(created_at) AS last_attempt_at
FROM (SELECT * FROM catalogue ANTI JOIN paid_lines USING (product_id))
LEFT JOIN lines USING (product_id)
GROUP BY ALL
