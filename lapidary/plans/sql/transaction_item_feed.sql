WITH j AS (SELECT DISTINCT age, job_id, period_eff_date, period_end_date
           FROM (SELECT *, dense_rank() OVER (ORDER BY bq_load_date DESC) AS age FROM policy_jobs) WHERE age <= 2 AND transaction_status = 'Bound'),
p AS (SELECT j.*, p.* EXCLUDE (job_id) FROM premium_postings p JOIN j USING (job_id) WHERE p.business_type = 'Direct'),
s AS (SELECT p.age, p.posting_id, s.*, coalesce(s.effective_date, p.period_eff_date) AS st, coalesce(s.expiration_date, p.period_end_date) AS en
      FROM p JOIN item_slices s ON s.branch_id = p.job_id AND s.fixed_id = p.fixed_id
      WHERE coalesce(s.effective_date, p.period_eff_date) <= p.effective_date AND p.effective_date < coalesce(s.expiration_date, p.period_end_date)
      QUALIFY row_number() OVER (PARTITION BY p.age, p.posting_id ORDER BY en DESC, s.slice_id DESC) = 1),
t AS (SELECT p.age, p.posting_id, p.job_id, p.coverage_public_id, p.amount,
             CASE WHEN p.charge_group = 'Premium' THEN 'PREMIUM' ELSE 'ADJUSTMENTS' END AS charge_sub_group,
             s.item_number, s.item_class, s.coverage_type_code, s.item_limit AS item_value, s.st AS item_effective_ts, s.en AS item_expiration_ts,
             s.is_inactive AS is_item_inactive
      FROM p LEFT JOIN s USING (age, posting_id))
SELECT * EXCLUDE (age), max(age) = 1 AS in_delta FROM t GROUP BY ALL HAVING min(age) = 1
