WITH j AS (SELECT DISTINCT * FROM (SELECT *, dense_rank() OVER (ORDER BY bq_load_date DESC) AS age FROM policy_jobs) WHERE age <= 2 AND transaction_status = 'Bound'),
p AS (SELECT job_id, sum(amount) AS cost FROM premium_postings WHERE business_type = 'Direct' GROUP BY job_id),
t AS (SELECT age, job_id, sha256('GW_' || job_id) AS source_transaction_number, job_number, policy_number, account_number, tran_type,
             greatest(coalesce(trans_eff_date, TIMESTAMP '1990-01-01'), coalesce(job_close_date, TIMESTAMP '1990-01-01')) AS accounting_ts,
             job_close_date, period_end_date, coalesce(cost, 0) AS transaction_cost, 'USD' AS currency
      FROM j LEFT JOIN p USING (job_id))
SELECT * EXCLUDE (age), max(age) = 1 AS in_delta FROM t GROUP BY ALL HAVING min(age) = 1
