WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound')
SELECT c.claim_number, v.job_id, v.term_number, v.model_number, v.tran_type
FROM claim_headers c LEFT JOIN bound v ON v.policy_number = c.policy_number AND v.trans_eff_date <= c.loss_date
QUALIFY row_number() OVER (PARTITION BY c.claim_number ORDER BY v.trans_eff_date DESC NULLS LAST, v.model_number DESC NULLS LAST, v.job_id DESC NULLS LAST) = 1
