SELECT count(*) - count(COLUMNS(*)) FROM products
