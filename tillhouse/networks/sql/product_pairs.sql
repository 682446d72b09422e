WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT booking_id, product_id FROM paid_lines)
    WHERE booking_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    baskets_both / baskets_a AS confidence_a_to_b, baskets_both / baskets_b AS confidence_b_to_a,
    baskets_both * (SELECT count(DISTINCT booking_id) FROM members) / (baskets_a * baskets_b)
        AS lift
FROM members AS a JOIN members AS b USING (booking_id)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING baskets_both >= 3
