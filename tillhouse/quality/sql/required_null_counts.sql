SELECT 'transactions' AS table_name, column_name, row_count, null_count
FROM (
    SELECT count(*) AS row_count,
        count(*) - count(COLUMNS(* EXCLUDE (order_no, payment_status, promo_code)))
    FROM lines
) UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'product', 'product_display_name', count(*), count(*) - count(product_display_name)
FROM products
