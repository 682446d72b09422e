SELECT * EXCLUDE (order_no) FROM lines
