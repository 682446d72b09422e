WITH RECURSIVE singles AS (
    SELECT product_id, list(DISTINCT booking_id) AS holders
    FROM paid_lines
    WHERE booking_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY product_id HAVING len(holders) >= 5
),
members AS (SELECT product_id, unnest(holders) AS booking_id FROM singles),
bundles AS (
    SELECT [product_id] AS ids, holders FROM singles
    UNION ALL
    SELECT ids || [product_id], list(booking_id)
    FROM (SELECT ids, unnest(holders) AS booking_id FROM bundles) JOIN members USING (booking_id)
    WHERE product_id > ids[-1]
    GROUP BY ids, product_id HAVING count(*) >= 5
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS bundle_size,
    len(holders) AS baskets
FROM bundles WHERE len(ids) > 1
