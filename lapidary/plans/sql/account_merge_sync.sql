WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM account_changes ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ct_id DESC, load_date DESC) = 1)
SELECT account_id, ct_id, account_number, email, city, state, postal_code, updated_ts FROM l WHERE sys_change_operation <> 'D'
