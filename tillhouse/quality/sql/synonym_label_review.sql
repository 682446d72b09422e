SELECT TRY_CAST(regexp_extract(id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
    productDisplayName AS product_display_name, subCategory AS sub_category,
    if(subCategory LIKE 'Skin%', 'Skin Care', 'Fragrances') AS cleaned_sub_category
FROM raw_product
WHERE subCategory IN ('Skin', 'Skin Care', 'Perfumes', 'Fragrance')
