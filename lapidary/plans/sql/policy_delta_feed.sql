WITH d AS (SELECT DISTINCT bq_load_date FROM policy_jobs ORDER BY bq_load_date DESC LIMIT 2),
cols AS (SELECT job_id, policy_number, account_number, tran_type, term_number, model_number, transaction_status, product_code,
                period_eff_date, period_end_date, trans_eff_date, job_close_date, bq_load_date FROM policy_jobs)
SELECT job_id, policy_number, account_number, tran_type, term_number, model_number, transaction_status, product_code,
       period_eff_date, period_end_date, trans_eff_date, job_close_date
FROM cols WHERE bq_load_date = (SELECT max(bq_load_date) FROM d)
EXCEPT
SELECT job_id, policy_number, account_number, tran_type, term_number, model_number, transaction_status, product_code,
       period_eff_date, period_end_date, trans_eff_date, job_close_date
FROM cols WHERE bq_load_date = (SELECT min(bq_load_date) FROM d)
