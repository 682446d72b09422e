SELECT product_id, revenue, position, (before + revenue) / overall AS cumulative_share,
    CASE WHEN 5 * before < 4 * overall THEN 'A' WHEN 20 * before < 19 * overall THEN 'B' ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS position,
        sum(revenue) OVER best_first - revenue AS before, sum(revenue) OVER () AS overall
    FROM (
        SELECT product_id, sum(quantity * item_price) AS revenue
        FROM paid_lines JOIN catalogue USING (product_id)
        GROUP BY ALL HAVING revenue > 0
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
