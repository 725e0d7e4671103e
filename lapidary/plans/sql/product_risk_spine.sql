WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound'), slices AS (
  SELECT s.*, b.trans_eff_date, b.product_code, b.period_eff_date, b.period_end_date,
         coalesce(s.effective_date, b.period_eff_date) AS s_start, coalesce(s.expiration_date, b.period_end_date) AS s_end
  FROM item_slices s JOIN bound b ON s.branch_id = b.job_id),
eff AS (
  SELECT * FROM slices WHERE s_start <= trans_eff_date AND trans_eff_date < s_end
  QUALIFY row_number() OVER (PARTITION BY branch_id, fixed_id ORDER BY s_start DESC, slice_id DESC) = 1)
SELECT b.job_id, b.product_code, e.fixed_id, e.slice_id FROM bound b LEFT JOIN eff e ON e.branch_id = b.job_id
