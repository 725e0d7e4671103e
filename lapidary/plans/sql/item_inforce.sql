WITH bound AS (
  SELECT DISTINCT * FROM policy_jobs
  WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'
),
ends AS (SELECT last_day(make_date(2024, m, 1)) AS month_end FROM range(1, 13) t(m)),
picked AS (
  SELECT month_end, b.* FROM ends JOIN bound b ON trans_eff_date <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, policy_number, term_number ORDER BY model_number DESC, job_id DESC) = 1
),
items AS (
  SELECT p.month_end, p.policy_number, p.term_number, s.fixed_id, p.job_id, s.item_class, s.risk_state,
         CASE WHEN s.coverage_type_code = 'SCH' THEN s.item_limit ELSE 0 END AS item_limit
  FROM picked p JOIN item_slices s ON s.branch_id = p.job_id
  WHERE p.period_eff_date <= month_end AND month_end < p.period_end_date AND p.tran_type <> 'Cancellation' AND s.is_inactive = 0
    AND coalesce(s.effective_date, p.period_eff_date) <= month_end AND month_end < coalesce(s.expiration_date, p.period_end_date)
  QUALIFY row_number() OVER (PARTITION BY month_end, p.policy_number, p.term_number, s.fixed_id
                             ORDER BY coalesce(s.effective_date, p.period_eff_date) DESC, s.slice_id DESC) = 1
)
SELECT i.*, coalesce((
  SELECT sum(q.amount) FROM premium_postings q JOIN bound v ON v.job_id = q.job_id
  WHERE v.policy_number = i.policy_number AND v.term_number = i.term_number AND q.fixed_id = i.fixed_id AND v.trans_eff_date <= i.month_end
    AND q.business_type = 'Direct' AND q.charge_group = 'Premium' AND q.effective_date <= i.month_end AND i.month_end < q.expiration_date
), 0) AS premium_inforce
FROM items i
