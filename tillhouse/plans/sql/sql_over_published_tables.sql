SELECT season, gender, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    avg(item_price) AS avg_item_price
FROM paid_lines JOIN products USING (product_id)
GROUP BY ALL
