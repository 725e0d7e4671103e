WITH upto AS (SELECT * FROM account_changes WHERE load_date <= DATE '2024-12-31'),
cur AS (SELECT * FROM upto QUALIFY load_date = max(load_date) OVER (PARTITION BY account_id))
SELECT ct_id, account_id, sys_change_operation, load_date, account_number, first_name, last_name, email, phone_home, phone_work, phone_cell, preferred_phone_type, address_line1, address_line2, city, state, postal_code, birth_date_text, updated_ts FROM cur WHERE account_id NOT IN (SELECT account_id FROM account_changes WHERE sys_change_operation = 'D')
