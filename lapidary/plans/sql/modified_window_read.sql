WITH parents AS (SELECT account_number, count(*) AS n_parent_changes FROM account_changes
                 WHERE sys_change_operation <> 'D' AND updated_ts >= TIMESTAMP '2024-03-01' AND updated_ts < TIMESTAMP '2024-04-01'
                 GROUP BY ALL),
jobs AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs))
SELECT j.account_number, j.job_id, j.policy_number, j.tran_type, p.n_parent_changes FROM jobs j JOIN parents p USING (account_number)
