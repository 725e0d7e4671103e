WITH upto AS (SELECT * FROM account_changes WHERE load_date <= DATE '2023-12-31'),
cur AS (SELECT * FROM upto QUALIFY load_date = max(load_date) OVER (PARTITION BY account_id))
SELECT account_id, ct_id, sys_change_operation, load_date, email, updated_ts FROM cur
WHERE account_id NOT IN (SELECT account_id FROM cur WHERE sys_change_operation = 'D')
