SELECT raw.id AS product_id, raw.articleType AS article_type,
    cleaned.article_type AS cleaned_article_type
FROM product_rows AS cleaned
