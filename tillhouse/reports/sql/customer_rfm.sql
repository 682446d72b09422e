SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2026-02-26' - max(created_at)::DATE)::INTEGER AS recency_days,
        count(*) AS paid_orders, coalesce(sum(total_amount), 0) AS spend
    FROM paid_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY customer_id
)
