WITH months AS (
    SELECT order_month, count(*) AS paid_orders, coalesce(sum(total_amount), 0) AS revenue,
        count(DISTINCT customer_id) AS buyers,
        count(DISTINCT customer_id) FILTER (created_at = first_at) AS new_buyers
    FROM (
        SELECT *, date_trunc('month', created_at)::DATE AS order_month,
            min(created_at) OVER (PARTITION BY customer_id) AS first_at
        FROM paid_orders WHERE created_at IS NOT NULL
    )
    GROUP BY ALL
)
SELECT this.*, this.revenue / nullif(previous.revenue, 0) - 1 AS growth,
    sum(this.revenue) OVER (ORDER BY this.order_month) AS revenue_to_date
FROM months AS this
LEFT JOIN months AS previous ON previous.order_month + INTERVAL 1 MONTH = this.order_month
