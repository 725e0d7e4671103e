SELECT job_id, policy_number, model_number, bq_load_date FROM policy_jobs WHERE bq_load_date > DATE '2024-12-30'
