SELECT id AS product_id, gender, masterCategory AS master_category, subCategory AS sub_category,
    articleType AS article_type, baseColour AS base_colour, season, year, usage,
    productDisplayName AS product_display_name
FROM raw_product WHERE subCategory = 'Perfumes' OR subCategory = 'Fragrance'
