WITH members AS (
    SELECT customer_id, date_trunc('month', min(first_join_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM accounts
    WHERE customer_id IS NOT NULL AND first_join_date IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month,
    date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since_join,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, coalesce(sum(total_amount), 0) AS revenue
FROM paid_orders JOIN members USING (customer_id)
WHERE created_at >= cohort_month
GROUP BY cohort_month, months_since_join, cohort_size
