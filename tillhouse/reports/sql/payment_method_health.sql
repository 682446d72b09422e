SELECT date_trunc('month', created_at)::DATE AS order_month, payment_method, count(*) AS attempts,
    count(*) FILTER (payment_status = 'Success') AS paid,
    count(*) FILTER (payment_status = 'Failed') AS failed,
    attempts - paid - failed AS undecided, failed / nullif(paid + failed, 0) AS failure_rate,
    coalesce(sum(total_amount) FILTER (payment_status = 'Failed'), 0) AS failed_amount
FROM shop_orders
GROUP BY order_month, payment_method
