WITH cells AS (
    SELECT 'raw_customer' AS table_name, column_name, value
    FROM raw_customer UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        customer_id, birthdate, home_location_lat, home_location_long, first_join_date
    ))
    UNION ALL
    SELECT 'raw_product', column_name, value
    FROM raw_product UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, year))
    UNION ALL
    SELECT 'raw_transactions', column_name, value
    FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        created_at, customer_id, promo_amount, shipment_fee, shipment_date_limit,
        shipment_location_lat, shipment_location_long, total_amount
    ))
),
judged AS (
    SELECT *, CASE
        WHEN column_name IN ('customer_id', 'id')
            THEN value SIMILAR TO ' *[+-]?\d+ *' AND TRY_CAST(value AS BIGINT) IS NOT NULL
        WHEN column_name = 'year'
            THEN value SIMILAR TO ' *[+-]?\d+ *' AND TRY_CAST(value AS INTEGER) IS NOT NULL
        WHEN column_name IN ('birthdate', 'first_join_date')
            THEN value SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND TRY_CAST(value AS DATE) IS NOT NULL
        WHEN column_name IN ('created_at', 'shipment_date_limit')
            THEN TRY_CAST(value AS TIMESTAMPTZ) IS NOT NULL AND value SIMILAR TO
                ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)? *'
        ELSE value SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            AND coalesce(isfinite(TRY_CAST(value AS DOUBLE)), false)
    END AS readable
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(value) FILTER (NOT readable) AS unreadable_count,
    min(value) FILTER (NOT readable) AS example
FROM judged GROUP BY ALL
