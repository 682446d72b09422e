SELECT * EXCLUDE (order_no) FROM corrected_lines
