SELECT table_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'customer' AS table_name, column_name, value
    FROM accounts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (gender, device_type, home_country))
    UNION ALL
    SELECT 'product', column_name, value
    FROM (SELECT * REPLACE (year::VARCHAR AS year) FROM products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        gender, master_category, sub_category, article_type, base_colour, season, year, usage
    ))
    UNION ALL
    SELECT 'transactions', column_name, value
    FROM lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (payment_method, payment_status))
)
GROUP BY ALL
