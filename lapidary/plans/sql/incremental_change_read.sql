SELECT ct_id, account_id, sys_change_operation, load_date, email, updated_ts FROM account_changes
WHERE load_date <= DATE '2024-09-30'
  AND load_date > coalesce((SELECT max(load_date) FROM account_changes WHERE load_date <= DATE '2024-06-30'), DATE '0001-01-01')
