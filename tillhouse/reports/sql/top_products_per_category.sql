SELECT category, order_year,
    (row_number() OVER (PARTITION BY category, order_year ORDER BY units DESC, product_id))::INTEGER
        AS position,
    product_id, units
FROM (
    SELECT category, year(created_at)::INTEGER AS order_year, product_id,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM paid_lines JOIN catalogue USING (product_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
