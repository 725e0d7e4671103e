WITH bound AS (
  SELECT DISTINCT * FROM policy_jobs
  WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'
),
statuses AS (
  SELECT claim_id, max(h) AS latest FROM (
    SELECT claim_id, unnest([{'at': x.entered_ts, 'id': x.history_id, 'status': x.status} FOR x IN status_history IF x.entered_ts IS NOT NULL]) AS h FROM claim_headers
  ) GROUP BY claim_id
),
lines AS (SELECT DISTINCT * FROM claim_lines)
SELECT c.claim_id, c.claim_number, c.product_code,
       (SELECT latest.status FROM statuses s WHERE s.claim_id = c.claim_id) AS current_status,
       coalesce(len([x FOR x IN c.status_history IF x.status = 'Reopened']), 0) AS n_reopened,
       (SELECT arg_max(v.job_id, (v.trans_eff_date, v.model_number, v.job_id)) FROM bound v
        WHERE v.policy_number = c.policy_number AND v.trans_eff_date <= c.loss_date) AS job_id,
       coalesce(sum(CASE WHEN transaction_type = 'Reserve' THEN amount
                         WHEN transaction_type = 'Payment' AND does_not_erode_reserves IS DISTINCT FROM true THEN -amount END), 0) AS outstanding_reserve,
       coalesce(sum(amount) FILTER (transaction_type = 'Payment' AND cost_type = 'ClaimCost'), 0) AS paid_loss,
       coalesce(sum(amount) FILTER (transaction_type = 'Payment' AND cost_type IN ('DCC', 'AO')), 0) AS paid_expense,
       coalesce(sum(amount) FILTER (transaction_type = 'Recovery' AND c.business_type IS DISTINCT FROM 'Ceded'), 0) AS recovered,
       coalesce(sum(CASE transaction_type WHEN 'RecoveryReserve' THEN amount WHEN 'Recovery' THEN -amount END)
                FILTER (c.business_type IS DISTINCT FROM 'Ceded'), 0) AS recovery_reserve
FROM claim_headers c LEFT JOIN lines l ON l.claim_number = c.claim_number
GROUP BY ALL
