SELECT first_name, last_name, first_name || ' ' || last_name AS user_name FROM user_records
