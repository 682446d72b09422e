SELECT * FROM product_mart ORDER BY total_quantity_sold DESC
