SELECT booking_id, row_count, version_count, count(order_no) AS paid_rows,
    coalesce(sum(total_amount) - max(total_amount), 0) AS excess_amount
FROM (
    SELECT booking_id, count(*) AS row_count, count(DISTINCT whole_row) AS version_count
    FROM raw_transactions AS whole_row
    WHERE booking_id IS NOT NULL
    GROUP BY booking_id HAVING row_count > 1
)
LEFT JOIN paid_orders USING (booking_id)
GROUP BY booking_id, row_count, version_count
