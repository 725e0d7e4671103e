WITH bound AS (
  SELECT DISTINCT * FROM policy_jobs
  WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'
),
ended AS (
  SELECT product_code, CAST(date_trunc('month', period_end_date) AS DATE) AS expiry_month, tran_type = 'Cancellation' AS is_cancelled,
         EXISTS (SELECT 1 FROM bound n WHERE n.policy_number = t.policy_number AND n.term_number = t.term_number + 1) AS is_followed
  FROM (SELECT * FROM bound QUALIFY row_number() OVER (PARTITION BY policy_number, term_number ORDER BY model_number DESC, job_id DESC) = 1) t
  WHERE CAST(period_end_date AS DATE) <= bq_load_date
)
SELECT product_code, expiry_month, count(*) AS terms, count(*) FILTER (is_cancelled) AS cancelled, count(*) FILTER (is_followed AND NOT is_cancelled) AS renewed,
       count(*) FILTER (is_followed AND NOT is_cancelled) / nullif(count(*) FILTER (NOT is_cancelled), 0) AS retention_rate
FROM ended GROUP BY product_code, expiry_month
