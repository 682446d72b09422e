SELECT raw.id AS product_id, raw.subCategory AS sub_category,
    cleaned.sub_category AS cleaned_sub_category
FROM product_rows AS cleaned
