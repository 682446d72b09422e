WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, kind, translate(
        trim(given, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS value
    FROM accounts UNPIVOT (given FOR kind IN (email, device_id))
    WHERE customer_id IS NOT NULL AND trim(given, ' ') != ''
),
links AS (
    SELECT DISTINCT one.customer_id AS member, other.customer_id AS linked
    FROM claims AS one JOIN claims AS other USING (kind, value)
),
reach AS (
    SELECT customer_id, customer_id AS member FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, linked FROM reach JOIN links USING (member)
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
