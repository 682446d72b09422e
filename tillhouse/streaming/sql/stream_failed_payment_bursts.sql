WITH failures AS (
    SELECT *, created_at > INTERVAL 30 MINUTE
        + lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS starts_burst
    FROM shop_orders
    WHERE payment_status = 'Failed' AND customer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT customer_id, min(created_at) AS first_failed_at, max(created_at) AS last_failed_at,
    count(*) AS failures, coalesce(sum(total_amount), 0) AS failed_amount
FROM (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY customer_id ORDER BY created_at)
        AS burst
    FROM failures
)
GROUP BY customer_id, burst HAVING count(*) >= 3
