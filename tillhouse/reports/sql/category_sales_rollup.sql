SELECT (3 - grouping(category) - grouping(sub_category) - grouping(article_type))::INTEGER AS depth,
    category, sub_category, article_type,
    count(*) AS line_count, count(DISTINCT product_id) AS products,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * item_price), 0) AS revenue
FROM paid_lines JOIN catalogue USING (product_id)
GROUP BY ROLLUP (category, sub_category, article_type)
HAVING line_count > 0
