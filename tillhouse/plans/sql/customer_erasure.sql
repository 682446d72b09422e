WITH activity AS (
    SELECT customer_id, coalesce(max(seen) < TIMESTAMP '2024-02-26', false) AS erased
    FROM (
        SELECT customer_id, first_join_date::TIMESTAMP AS seen FROM accounts
        UNION ALL SELECT customer_id, created_at FROM shop_orders
    )
    GROUP BY customer_id
),
in_bronze AS (
    SELECT TRY_CAST(regexp_extract(raw_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS customer_id,
        sum(list_count(personal)) AS bronze_values
    FROM (
        SELECT customer_id AS raw_id, [
            first_name, last_name, username, email, birthdate, device_id,
            home_location_lat, home_location_long
        ] AS personal
        FROM raw_customer
        UNION ALL
        SELECT customer_id, [shipment_location_lat, shipment_location_long] FROM raw_transactions
    )
    GROUP BY ALL
),
in_lines AS (
    SELECT customer_id, count(shipment_location_lat) + count(shipment_location_long) AS line_values
    FROM lines GROUP BY customer_id
)
SELECT customer_id, erased,
    if(erased, 0, coalesce(bronze_values, 0))::BIGINT AS bronze_values,
    if(erased, 0, coalesce(line_values, 0))::BIGINT AS line_values,
    if(erased, NULL, email) AS email, if(erased, NULL, customers.name) AS name,
    total_orders, total_spent
FROM customers
JOIN customer_mart USING (customer_id)
JOIN activity USING (customer_id)
LEFT JOIN in_bronze USING (customer_id)
LEFT JOIN in_lines USING (customer_id)
