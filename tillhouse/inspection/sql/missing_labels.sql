SELECT id AS product_id, baseColour AS base_colour, usage,
    nullif(baseColour, 'NA') AS cleaned_base_colour, nullif(usage, 'NA') AS cleaned_usage
FROM raw_product
