SELECT booking_id, created_at, payment_status, customer_id, home_location, product_id, category,
    quantity, quantity * item_price AS line_value,
    CASE
        WHEN count(line_value) OVER basket = count(*) OVER basket
            AND sum(line_value) OVER basket > 0
            THEN total_amount * line_value / sum(line_value) OVER basket
        ELSE total_amount / count(*) OVER basket
    END AS allocated_amount
FROM lines
LEFT JOIN catalogue USING (product_id)
LEFT JOIN (SELECT customer_id, min(home_location) AS home_location FROM accounts GROUP BY ALL)
    USING (customer_id)
WINDOW basket AS (PARTITION BY order_no)
