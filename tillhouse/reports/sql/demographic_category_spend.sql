SELECT if(age BETWEEN 0 AND 109, age // 10 * 10, NULL)::INTEGER AS age_decade,
    customer_gender, category, count(DISTINCT customer_id) AS buyers, count(*) AS line_count,
    coalesce(sum(quantity * item_price), 0) AS revenue
FROM (
    SELECT *, year(created_at) - year(born) AS age
    FROM paid_lines
    JOIN catalogue USING (product_id)
    JOIN (
        SELECT customer_id, min(gender) AS customer_gender, min(birthdate) AS born
        FROM accounts GROUP BY ALL
    ) USING (customer_id)
)
GROUP BY ALL
