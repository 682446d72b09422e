SELECT *,
    (dense_rank() OVER (PARTITION BY home_location ORDER BY spend DESC))::INTEGER AS region_rank,
    spend / nullif(sum(spend) OVER (PARTITION BY home_location), 0) AS region_share
FROM (
    SELECT home_location, customer_id, coalesce(sum(total_amount), 0) AS spend
    FROM paid_orders
    JOIN (SELECT customer_id, min(home_location) AS home_location FROM accounts GROUP BY ALL)
        USING (customer_id)
    GROUP BY ALL
)
QUALIFY region_rank <= 10
