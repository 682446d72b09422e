SELECT code AS promo_code, count(*) AS paid_orders, count(DISTINCT customer_id) AS buyers,
    coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(promo_amount), 0) AS discount,
    avg(total_amount) AS avg_ticket,
    count(DISTINCT customer_id) FILTER (created_at = first_at) AS first_time_buyers
FROM (
    SELECT *, min(created_at) OVER (PARTITION BY customer_id) AS first_at,
        nullif(translate(
            trim(promo_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), '') AS code
    FROM paid_orders
)
GROUP BY code
