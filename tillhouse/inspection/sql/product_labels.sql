SELECT product_id, product_display_name AS product, gender, master_category AS category,
    sub_category, article_type
FROM products
