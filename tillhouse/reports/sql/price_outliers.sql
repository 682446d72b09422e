SELECT booking_id, product_id, item_price, median(item_price) OVER product AS median_price,
    item_price / median_price AS price_ratio
FROM lines
WHERE product_id IS NOT NULL AND item_price > 0
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 10
    AND (item_price > 3 * median_price OR 3 * item_price < median_price)
