SELECT * EXCLUDE (order_no) FROM paid_lines
