WITH pairs AS (SELECT DISTINCT account_id, sys_change_operation FROM account_changes
               WHERE load_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'),
base AS (SELECT * FROM account_changes WHERE load_date <= DATE '2024-01-31' AND sys_change_operation <> 'D'
         QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ct_id DESC, load_date DESC) = 1)
SELECT p.account_id, p.sys_change_operation,
       CASE WHEN p.sys_change_operation <> 'D' THEN b.account_number END AS account_number,
       CASE WHEN p.sys_change_operation <> 'D' THEN b.email END AS email,
       CASE WHEN p.sys_change_operation <> 'D' THEN b.updated_ts END AS updated_ts
FROM pairs p LEFT JOIN base b USING (account_id)
