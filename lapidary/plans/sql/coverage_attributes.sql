WITH bound AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'),
c AS (SELECT job_id, coverage_public_id, coverage_code, coverage_level, fixed_id, min(effective_date) AS coverage_start, max(expiration_date) AS coverage_end
      FROM premium_postings WHERE job_id IN (SELECT job_id FROM bound) GROUP BY ALL),
s AS (SELECT s.*, coalesce(s.effective_date, b.period_eff_date) AS st,
             coalesce(s.effective_date, b.period_eff_date) <= b.trans_eff_date AND b.trans_eff_date < coalesce(s.expiration_date, b.period_end_date) AS is_effective
      FROM item_slices s JOIN bound b ON s.branch_id = b.job_id
      QUALIFY row_number() OVER (PARTITION BY s.branch_id, s.fixed_id ORDER BY is_effective DESC, st DESC, s.slice_id DESC) = 1),
f AS (SELECT slice_id, min(f.value) FILTER (WHERE f.name = 'metal') AS metal, min(f.value) FILTER (WHERE f.name = 'stone_type') AS stone_type,
             min(f.value) FILTER (WHERE f.name = 'carat_weight') AS carat_weight, min(f.value) FILTER (WHERE f.name = 'appraisal_year') AS appraisal_year,
             min(f.value) FILTER (WHERE f.name = 'gender') AS gender, min(f.value) FILTER (WHERE f.name = 'stone_count') AS stone_count
      FROM (SELECT slice_id, unnest(features) AS f FROM s) GROUP BY slice_id)
SELECT c.job_id, c.coverage_public_id, c.coverage_code, c.coverage_level, c.fixed_id, c.coverage_start, c.coverage_end,
       s.slice_id, s.is_effective, s.item_class, CAST(s.item_limit AS DECIMAL(38,9)) AS item_limit, s.risk_state,
       f.metal, f.stone_type, f.carat_weight, f.appraisal_year, f.gender, f.stone_count
FROM c LEFT JOIN s ON s.branch_id = c.job_id AND s.fixed_id = c.fixed_id LEFT JOIN f ON f.slice_id = s.slice_id
