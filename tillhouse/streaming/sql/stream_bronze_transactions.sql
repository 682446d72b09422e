SELECT * EXCLUDE (document) FROM order_rows WHERE update_id IS NOT NULL
