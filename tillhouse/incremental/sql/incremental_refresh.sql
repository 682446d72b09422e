WITH loads(load_no, until) AS (
    VALUES (0, TIMESTAMP '-infinity'), (1, TIMESTAMP '2026-02-01'), (2, TIMESTAMP 'infinity')
),
deciding AS (
    SELECT * FROM loads JOIN order_updates ON delivered_at < until WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_no, booking_id ORDER BY delivered_at DESC, update_id DESC
    ) = 1
),
current_orders AS (
    SELECT * FROM (SELECT * FROM loads, shop_orders) ANTI JOIN deciding USING (load_no, booking_id)
    UNION ALL BY NAME
    SELECT * FROM deciding
),
current_lines AS (
    SELECT load_no, line.* FROM current_orders JOIN typed_line_rows AS line USING (order_no)
),
current_ids AS (
    SELECT DISTINCT load_no, customer_id FROM loads, typed_account_rows
    WHERE customer_id IS NOT NULL AND (update_id IS NULL OR delivered_at < until)
),
measured AS (
    SELECT load_no, 0 AS customers, 0 AS line_count, 0 AS paid_orders, 0::DOUBLE AS revenue,
        0 AS customer_mart_orders, 0::DOUBLE AS customer_mart_spent,
        0 AS product_mart_orders, 0::DOUBLE AS product_mart_revenue
    FROM loads
    UNION ALL BY NAME SELECT load_no, 1 AS customers FROM current_ids
    UNION ALL BY NAME SELECT load_no, 1 AS line_count FROM current_lines
    UNION ALL BY NAME
    SELECT load_no, 1 AS paid_orders, total_amount AS revenue
    FROM current_orders WHERE payment_status = 'Success' AND created_at IS NOT NULL
    UNION ALL BY NAME
    SELECT load_no, 1 AS customer_mart_orders, total_amount AS customer_mart_spent
    FROM current_lines JOIN current_ids USING (load_no, customer_id)
    WHERE payment_status = 'Success'
    UNION ALL BY NAME
    SELECT load_no, 1 AS product_mart_orders, total_amount AS product_mart_revenue
    FROM current_lines JOIN products USING (product_id) WHERE payment_status = 'Success'
)
SELECT load_no, sum(COLUMNS(['customers', 'line_count', 'paid_orders']))::BIGINT,
    sum(revenue) AS revenue,
    sum(customer_mart_orders)::BIGINT AS customer_mart_orders,
    sum(customer_mart_spent) AS customer_mart_spent,
    sum(product_mart_orders)::BIGINT AS product_mart_orders,
    sum(product_mart_revenue) AS product_mart_revenue
FROM measured
GROUP BY load_no
