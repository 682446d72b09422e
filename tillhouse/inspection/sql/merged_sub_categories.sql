SELECT id AS product_id, subCategory AS sub_category,
    CASE subCategory WHEN 'Skin' THEN 'Skin Care' WHEN 'Perfumes' THEN 'Fragrance' ELSE subCategory
    END AS cleaned_sub_category
FROM raw_product
