WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM account_changes WHERE load_date <= DATE '2024-06-30') QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ct_id DESC, load_date DESC) = 1),
y AS (SELECT * FROM (SELECT DISTINCT * FROM account_changes WHERE load_date <= DATE '2024-06-29') QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ct_id DESC, load_date DESC) = 1)
SELECT account_id, account_number, first_name, last_name, email, city, state, postal_code FROM t WHERE sys_change_operation <> 'D'
EXCEPT
SELECT account_id, account_number, first_name, last_name, email, city, state, postal_code FROM y WHERE sys_change_operation <> 'D'
