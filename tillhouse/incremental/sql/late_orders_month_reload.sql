SELECT date_trunc('month', created_at)::DATE AS order_month,
    count(*) - count(update_id) AS lines_before, count(update_id) AS lines_added,
    count(*) AS lines_after, count(update_id) > 0 AS touched
FROM (
    SELECT * FROM lines
    UNION ALL BY NAME
    SELECT * FROM corrected_lines ANTI JOIN raw_transactions USING (booking_id)
    WHERE update_id IS NOT NULL
)
GROUP BY order_month
