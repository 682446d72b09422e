SELECT 'customer' AS table_name, rule, row_count, violations
FROM (
    SELECT count(*) AS row_count,
        count(*) FILTER (
            home_location_lat NOT BETWEEN -90 AND 90 OR home_location_long NOT BETWEEN -180 AND 180
        ) AS home_off_the_globe,
        count(*) FILTER (first_join_date > DATE '2026-02-26') AS joined_in_the_future,
        count(*) FILTER (first_join_date < birthdate) AS joined_before_birth,
        count(*) FILTER (date_diff('year', birthdate, first_join_date) > 110)
            AS joined_aged_over_110
    FROM accounts
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'transactions', rule, row_count, violations
FROM (
    SELECT count(*) AS row_count,
        count(*) FILTER (
            shipment_location_lat NOT BETWEEN -90 AND 90
            OR shipment_location_long NOT BETWEEN -180 AND 180
        ) AS shipped_off_the_globe,
        count(*) FILTER (shipment_date_limit < created_at) AS deadline_before_order,
        count(*) FILTER (promo_amount > 0 AND (promo_code IS NULL OR promo_code SIMILAR TO ' *'))
            AS discount_without_code
    FROM shop_orders
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (row_count))))
