WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound')
SELECT product_code, date_trunc('month', job_close_date)::DATE AS close_month,
       CAST(sum(CASE tran_type WHEN 'Cancellation' THEN -1 WHEN 'PolicyChange' THEN 0 ELSE 1 END) AS BIGINT) AS policy_count,
       count(*) AS n_jobs
FROM bound WHERE job_close_date IS NOT NULL GROUP BY ALL
