SELECT customer_id, coalesce(old.spent, 0) AS spent_before, coalesce(new.spent, 0) AS spent_after,
    (dense_rank() OVER (ORDER BY spent_before DESC))::INTEGER AS rank_before,
    (dense_rank() OVER (ORDER BY spent_after DESC))::INTEGER AS rank_after,
    rank_before - rank_after AS rank_gain
FROM customers
LEFT JOIN (SELECT customer_id, sum(total_amount) AS spent FROM paid_lines GROUP BY ALL) AS old
    USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(total_amount) AS spent
    FROM corrected_lines WHERE payment_status = 'Success' GROUP BY ALL
) AS new USING (customer_id)
WHERE customer_id IS NOT NULL
