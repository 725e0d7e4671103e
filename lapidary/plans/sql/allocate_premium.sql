WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound'), slices AS (
  SELECT s.*, b.trans_eff_date, b.product_code, b.period_eff_date, b.period_end_date,
         coalesce(s.effective_date, b.period_eff_date) AS s_start, coalesce(s.expiration_date, b.period_end_date) AS s_end
  FROM item_slices s JOIN bound b ON s.branch_id = b.job_id),
eff AS (
  SELECT * FROM slices WHERE s_start <= trans_eff_date AND trans_eff_date < s_end
  QUALIFY row_number() OVER (PARTITION BY branch_id, fixed_id ORDER BY s_start DESC, slice_id DESC) = 1),
tot AS (SELECT job_id, sum(amount) AS total FROM premium_postings WHERE business_type = 'Direct' AND charge_group = 'Premium' GROUP BY ALL),
it AS (SELECT branch_id AS job_id, fixed_id, CAST(item_limit AS DOUBLE) AS item_limit, sum(CAST(item_limit AS DOUBLE)) OVER (PARTITION BY branch_id) AS lsum FROM eff)
SELECT it.job_id, it.fixed_id, it.item_limit, CASE WHEN lsum = 0 THEN 0.0 ELSE item_limit / lsum END AS share,
       coalesce(CAST(tot.total AS DOUBLE), 0.0) * (CASE WHEN lsum = 0 THEN 0.0 ELSE item_limit / lsum END) AS allocated_premium
FROM it LEFT JOIN tot USING (job_id)
