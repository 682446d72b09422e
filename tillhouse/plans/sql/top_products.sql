SELECT * FROM product_mart
ORDER BY total_quantity_sold DESC, product_id, product, gender, category, sub_category, article_type
LIMIT 50
