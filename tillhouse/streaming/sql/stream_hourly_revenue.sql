SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS attempts,
    count(*) FILTER (payment_status = 'Success') AS paid,
    count(*) FILTER (payment_status = 'Failed') AS failed,
    coalesce(sum(total_amount) FILTER (payment_status = 'Success'), 0) AS revenue
FROM shop_orders WHERE created_at IS NOT NULL
GROUP BY ALL
