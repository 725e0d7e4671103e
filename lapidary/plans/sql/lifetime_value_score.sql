WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound'),
latest AS (SELECT * FROM bound QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY term_number DESC, model_number DESC, job_id DESC) = 1),
slices AS (
  SELECT s.*, b.trans_eff_date, coalesce(s.effective_date, b.period_eff_date) AS s_start, coalesce(s.expiration_date, b.period_end_date) AS s_end
  FROM item_slices s JOIN latest b ON s.branch_id = b.job_id),
eff AS (SELECT * FROM slices WHERE s_start <= trans_eff_date AND trans_eff_date < s_end
        QUALIFY row_number() OVER (PARTITION BY branch_id, fixed_id ORDER BY s_start DESC, slice_id DESC) = 1),
top AS (SELECT branch_id AS job_id, item_class FROM eff QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY item_limit DESC, item_number ASC) = 1),
p AS (SELECT l.policy_number, l.job_id,
             coalesce((SELECT max(coefficient) FROM model_factors WHERE model_name = 'ltv' AND factor_name = 'intercept'), 0)
             + coalesce(round((SELECT min(coefficient) FROM model_factors m WHERE m.model_name = 'ltv' AND m.factor_name = 'item_class' AND m.level_value = t.item_class), 3), 0)
             + coalesce(round((SELECT coefficient FROM model_factors m WHERE m.model_name = 'ltv' AND m.factor_name = 'tenure_years' AND m.band_min <= CAST(floor(date_diff('day', l.original_eff_date::DATE, l.trans_eff_date::DATE) / 365.25) AS DOUBLE) AND CAST(floor(date_diff('day', l.original_eff_date::DATE, l.trans_eff_date::DATE) / 365.25) AS DOUBLE) <= m.band_max ORDER BY m.band_min LIMIT 1), 3), 0)
             + coalesce(round((SELECT min(coefficient) FROM model_factors m WHERE m.model_name = 'ltv' AND m.factor_name = 'product' AND m.level_value = l.product_code), 3), 0) AS x
      FROM latest l LEFT JOIN top t USING (job_id))
SELECT policy_number, job_id, exp(x) AS ltv, (SELECT rank_value FROM model_factors m WHERE m.model_name = 'ltv' AND m.factor_name = 'ltv_band' AND m.band_min <= exp(x) AND exp(x) <= m.band_max ORDER BY m.band_min LIMIT 1) AS ltv_rank FROM p
