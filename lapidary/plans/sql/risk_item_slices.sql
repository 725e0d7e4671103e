WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound'),
s AS (SELECT s.slice_id, s.branch_id, s.fixed_id,
             coalesce(s.effective_date, b.period_eff_date) AS st,
             coalesce(s.effective_date, b.period_eff_date) <= b.trans_eff_date AND b.trans_eff_date < coalesce(s.expiration_date, b.period_end_date) AS is_effective
      FROM item_slices s JOIN bound b ON s.branch_id = b.job_id)
SELECT slice_id, branch_id, fixed_id, is_effective,
       CAST(row_number() OVER (PARTITION BY branch_id, fixed_id ORDER BY is_effective DESC, st DESC, slice_id DESC) AS INTEGER) AS slice_rank
FROM s
