WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound'), slices AS (
  SELECT s.*, b.trans_eff_date, b.insured_birth_date,
         coalesce(s.effective_date, b.period_eff_date) AS s_start, coalesce(s.expiration_date, b.period_end_date) AS s_end
  FROM item_slices s JOIN bound b ON s.branch_id = b.job_id),
eff AS (
  SELECT * FROM slices WHERE s_start <= trans_eff_date AND trans_eff_date < s_end
  QUALIFY row_number() OVER (PARTITION BY branch_id, fixed_id ORDER BY s_start DESC, slice_id DESC) = 1),
it AS (SELECT branch_id AS job_id, item_limit,
              CAST(CAST((SELECT min(coefficient) FROM model_factors m WHERE m.model_name = 'risk_profile' AND m.factor_name = 'item_class' AND m.level_value = item_class) AS VARCHAR) AS DECIMAL(8,4)) * CAST(CAST((SELECT min(coefficient) FROM model_factors m WHERE m.model_name = 'risk_profile' AND m.factor_name = 'state' AND m.level_value = risk_state) AS VARCHAR) AS DECIMAL(8,4))
              * CAST(CAST((SELECT coefficient FROM model_factors m WHERE m.model_name = 'risk_profile' AND m.factor_name = 'item_limit' AND m.band_min <= CAST(item_limit AS DOUBLE) AND CAST(item_limit AS DOUBLE) <= m.band_max ORDER BY m.band_min LIMIT 1) AS VARCHAR) AS DECIMAL(8,4))
              * CAST(CAST((SELECT coefficient FROM model_factors m WHERE m.model_name = 'risk_profile' AND m.factor_name = 'insured_age' AND m.band_min <= CAST(floor(date_diff('day', insured_birth_date, trans_eff_date::DATE) / 365.25) AS DOUBLE) AND CAST(floor(date_diff('day', insured_birth_date, trans_eff_date::DATE) / 365.25) AS DOUBLE) <= m.band_max ORDER BY m.band_min LIMIT 1) AS VARCHAR) AS DECIMAL(8,4)) AS p
       FROM eff WHERE is_inactive = 0),
sc AS (SELECT job_id, item_limit, CAST(round(p, 3) * 1000 AS BIGINT) AS milli FROM it),
j AS (SELECT job_id, count(*) AS n, sum(item_limit) AS limits, sum(milli) AS s, count(milli) AS k FROM sc GROUP BY ALL),
r AS (SELECT b.job_id, coalesce(j.n, 0) AS n_items,
             CASE WHEN b.insured_country <> 'US' OR coalesce(j.limits = 0, true) THEN 0.0
                  WHEN j.k = 0 THEN NULL
                  ELSE (CASE WHEN j.s >= 0 THEN (2 * j.s + j.k) // (2 * j.k) ELSE -((-2 * j.s + j.k) // (2 * j.k)) END) / 1000.0 END AS risk_score
      FROM bound b LEFT JOIN j USING (job_id)),
rp AS (SELECT job_id, n_items, risk_score, (SELECT rank_value FROM model_factors m WHERE m.model_name = 'risk_profile' AND m.factor_name = 'score_band' AND m.band_min <= risk_score AND risk_score <= m.band_max ORDER BY m.band_min LIMIT 1) AS risk_rank FROM r),
prem AS (SELECT job_id, CAST(sum(amount) AS DOUBLE) AS premium FROM premium_postings WHERE business_type = 'Direct' AND charge_group = 'Premium' GROUP BY ALL),
v AS (SELECT b.job_id, b.policy_number, b.term_number, p.premium, rp.risk_rank AS grp FROM bound b LEFT JOIN prem p USING (job_id) LEFT JOIN rp USING (job_id)),
t AS (SELECT policy_number, term_number,
             CAST(round(sum(CASE WHEN grp IS NOT NULL AND premium > 0 THEN premium * grp END) / sum(CASE WHEN grp IS NOT NULL AND premium > 0 THEN premium END), 0) AS BIGINT) AS scored,
             sum(premium) AS term_premium
      FROM v GROUP BY ALL),
c AS (SELECT *, last_value(scored IGNORE NULLS) OVER (PARTITION BY policy_number ORDER BY term_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS risk_group FROM t)
SELECT policy_number, term_number, term_premium, risk_group, scored IS NULL AND risk_group IS NOT NULL AS carried FROM c
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY term_number DESC) = 1
