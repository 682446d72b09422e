-- The exports, typed and cleaned in plain DuckDB SQL. Times are UTC without a zone.
WITH RECURSIVE
account_rows AS (
    SELECT NULL::BIGINT AS update_id, NULL::TIMESTAMP AS delivered_at, * FROM raw_customer
    UNION ALL BY NAME
    SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at) FROM customer_updates
),
typed_account_rows AS (
    SELECT
        TRY_CAST(regexp_extract(customer_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS customer_id,
        username, email, gender,
        TRY_CAST(regexp_extract(birthdate, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS birthdate,
        device_type, device_id, device_version,
        list_filter([TRY_CAST(regexp_extract(
            COLUMNS(['home_location_lat', 'home_location_long']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE)], lambda number: isfinite(number))[1],
        home_location, home_country,
        TRY_CAST(regexp_extract(first_join_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
            AS first_join_date,
        first_name || ' ' || last_name AS name,
        update_id, delivered_at,
        row_number() OVER (
            ORDER BY r.first_name, r.last_name, r.username, r.email, r.gender, r.birthdate,
                r.device_type, r.device_id, r.device_version, r.home_location_lat,
                r.home_location_long, r.home_location, r.home_country, r.first_join_date
        ) AS text_order
    FROM account_rows AS r
),
accounts AS (
    SELECT * EXCLUDE (update_id, delivered_at, text_order)
    FROM typed_account_rows WHERE update_id IS NULL
),
account_updates AS (
    SELECT DISTINCT * EXCLUDE (text_order) FROM typed_account_rows WHERE update_id IS NOT NULL
),
customers AS (
    SELECT * EXCLUDE (update_id, delivered_at, text_order)
    FROM typed_account_rows WHERE update_id IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY first_join_date DESC NULLS LAST, text_order
    ) = 1
),
product_rows AS (
    SELECT
        TRY_CAST(regexp_extract(id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
        CASE
            WHEN gender IN ('Men', 'Boys') THEN 'M'
            WHEN gender IN ('Women', 'Girls') THEN 'F'
            WHEN gender = 'Unisex' THEN 'U'
            ELSE 'Undefined'
        END AS gender,
        masterCategory AS master_category,
        CASE
            WHEN subCategory = 'Skin' THEN 'Skin Care'
            WHEN subCategory = 'Perfumes' THEN 'Fragrances'
            WHEN subCategory = 'Dress' THEN 'Dresses'
            WHEN subCategory IN ('Apparel Set', 'Saree', 'Water Bottle', 'Sandal', 'Fragrance')
                THEN subCategory || 's'
            ELSE subCategory
        END AS sub_category,
        CASE articleType
            WHEN 'Tshirts' THEN 'T-Shirts'
            WHEN 'Night suits' THEN 'Night Suits'
            WHEN 'Key chain' THEN 'Key Chain'
            WHEN 'Ipad' THEN 'iPad'
            WHEN 'Mens Grooming Kit' THEN 'Men''s Grooming Kit'
            ELSE articleType
        END AS article_type,
        nullif(baseColour, 'NA') AS base_colour,
        season,
        TRY_CAST(regexp_extract(year, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
        nullif(usage, 'NA') AS usage,
        productDisplayName AS product_display_name,
        raw
    FROM raw_product AS raw
),
products AS (SELECT * EXCLUDE (raw) FROM product_rows),
catalogue AS (
    SELECT product_id, min(product_display_name) AS product, min(master_category) AS category,
        min(sub_category) AS sub_category, min(article_type) AS article_type
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id
),
feed_lines AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda field: if(
            field SIMILAR TO '(?s)"(?:[^"\\]|\\.)*"',
            regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'),
            field
        )
    ) AS fields
    FROM product_feed WHERE trim(line_text, ' ') != ''
),
order_rows AS (
    SELECT *,
        -- DuckDB reads only double quotes. One-word strings get them; no others matter here.
        TRY_CAST(regexp_replace(
            product_metadata, '''(\w*)''|"(\w*)"|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"',
            '"\1\2"', 'g'
        ) AS JSON) AS document
    FROM (
        SELECT NULL::BIGINT AS update_id, NULL::TIMESTAMP AS delivered_at, * FROM raw_transactions
        UNION ALL BY NAME
        SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at)
        FROM transaction_updates
    )
),
typed_order_rows AS MATERIALIZED (
    SELECT
        row_number() OVER () AS order_no, update_id, delivered_at,
        TRY_CAST(regexp_extract(customer_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS customer_id,
        booking_id, session_id, product_metadata, payment_method, payment_status, promo_code,
        list_filter([TRY_CAST(regexp_extract(
            COLUMNS('_amount$|_fee$|_lat$|_long$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE)], lambda number: isfinite(number))[1],
        make_timestamp(epoch_us(TRY_CAST(regexp_replace(regexp_extract(
            COLUMNS(['created_at', 'shipment_date_limit']),
            '^ *(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?) *$', 1
        ), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ))),
        list_filter(
            CASE json_type(document)
                WHEN 'ARRAY' THEN document -> '$[*]' WHEN 'OBJECT' THEN [document]
            END,
            lambda item: json_type(item) = 'OBJECT'
        ) AS items,
        struct_pack(r.customer_id, r.created_at, r.shipment_date_limit, r.total_amount) AS raw
    FROM order_rows AS r
),
typed_line_rows AS (
    SELECT
        order_no, update_id, customer_id, booking_id, session_id,
        TRY_CAST(regexp_extract(item -> 'product_id', '^-?\d+$') AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(item -> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
        TRY_CAST(regexp_extract(item -> 'item_price', '^-?\d+$') AS BIGINT)::DOUBLE AS item_price,
        payment_method, payment_status, promo_amount, promo_code, shipment_fee,
        shipment_date_limit, shipment_location_lat, shipment_location_long, total_amount, created_at
    FROM (SELECT *, unnest(items) AS item FROM typed_order_rows)
),
shop_orders AS (SELECT * FROM typed_order_rows WHERE update_id IS NULL),
order_updates AS (SELECT * FROM typed_order_rows WHERE update_id IS NOT NULL),
lines AS (SELECT * EXCLUDE (update_id) FROM typed_line_rows WHERE update_id IS NULL),
paid_orders AS (SELECT * FROM shop_orders WHERE payment_status = 'Success'),
paid_lines AS (SELECT * FROM lines WHERE payment_status = 'Success'),
deciding_updates AS (
    SELECT * FROM order_updates WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY delivered_at DESC, update_id DESC
    ) = 1
),
corrected_lines AS (
    SELECT * FROM lines ANTI JOIN deciding_updates USING (booking_id)
    UNION ALL BY NAME
    SELECT * FROM typed_line_rows SEMI JOIN deciding_updates USING (update_id)
),
customer_mart AS (
    SELECT *, (dense_rank() OVER (ORDER BY total_spent DESC NULLS LAST))::INTEGER
        AS customer_rank_by_revenue
    FROM (
        SELECT customer_id, name, gender, birthdate, home_location, home_country,
            home_location_lat, home_location_long,
            count(*) FILTER (paid) AS total_orders,
            sum(if(paid, total_amount, 0)) AS total_spent,
            avg(total_amount) FILTER (paid) AS avg_ticket,
            min(created_at) FILTER (paid) AS first_purchase_date,
            max(created_at) FILTER (paid) AS last_purchase_date,
            (DATE '2026-02-26' - first_join_date)::INTEGER AS customer_lifetime_days
        FROM customers
        LEFT JOIN (SELECT *, payment_status = 'Success' AS paid FROM lines) USING (customer_id)
        GROUP BY ALL
    )
),
product_mart AS (
    SELECT product_id, product_display_name AS product,
        sum(quantity)::BIGINT AS total_quantity_sold, sum(total_amount) AS total_revenue,
        count(*) AS total_orders, gender, master_category AS category, sub_category, article_type
    FROM paid_lines JOIN products USING (product_id)
    GROUP BY ALL
)
