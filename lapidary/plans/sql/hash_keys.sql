SELECT job_id, bq_load_date, sha256('GWPC_' || job_number) AS transaction_key,
       sha256('GWPC_' || job_number || '_' || agency_code) AS agency_key,
       to_base64(unhex(sha256(concat_ws(' ', policy_number, agency_code, insured_state)))) AS content_key
FROM policy_jobs
