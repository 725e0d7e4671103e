WITH p AS (SELECT coalesce(written_date, posted_ts::DATE) AS accounting_date, job_id, fixed_id, coverage_code, amount
           FROM premium_postings WHERE business_type = 'Direct' AND charge_group = 'Premium'),
g AS (SELECT accounting_date, job_id, fixed_id, coverage_code, CAST(sum(amount) AS DECIMAL(38,9)) AS written_premium, count(*) AS n_postings
      FROM p GROUP BY ALL),
pol AS (SELECT job_id, max(policy_number) AS policy_number FROM policy_jobs GROUP BY ALL)
SELECT g.accounting_date, g.job_id, g.fixed_id, g.coverage_code, pol.policy_number, g.written_premium, g.n_postings
FROM g LEFT JOIN pol USING (job_id)
