SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS name FROM raw_customer
