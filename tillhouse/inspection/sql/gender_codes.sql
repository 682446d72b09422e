SELECT raw.id AS product_id, raw.gender, cleaned.gender AS cleaned_gender
FROM product_rows AS cleaned
