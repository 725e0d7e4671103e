SELECT job_id, policy_number, job_number, tran_type, term_number, model_number, transaction_status, bq_load_date
FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)
