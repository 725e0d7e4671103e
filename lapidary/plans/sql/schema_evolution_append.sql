SELECT job_id, policy_number, bq_load_date, NULL::VARCHAR AS agency_code, NULL::VARCHAR AS insured_state FROM policy_jobs
WHERE bq_load_date < (SELECT max(bq_load_date) FROM policy_jobs)
UNION ALL
SELECT job_id, policy_number, bq_load_date, agency_code, insured_state FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)
