WITH jobs AS (SELECT DISTINCT job_id, period_eff_date, period_end_date FROM policy_jobs
              WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
p AS (SELECT p.*, j.period_eff_date, j.period_end_date FROM premium_postings p JOIN jobs j USING (job_id) WHERE p.business_type = 'Direct'),
c AS (SELECT p.posting_id, s.slice_id, coalesce(s.expiration_date, p.period_end_date) AS s_end
      FROM p JOIN item_slices s ON s.branch_id = p.job_id AND s.fixed_id = p.fixed_id
      WHERE coalesce(s.effective_date, p.period_eff_date) <= p.effective_date::TIMESTAMP
        AND p.effective_date::TIMESTAMP < coalesce(s.expiration_date, p.period_end_date)
      QUALIFY row_number() OVER (PARTITION BY p.posting_id ORDER BY s_end DESC, s.slice_id DESC) = 1)
SELECT p.posting_id, p.job_id, p.fixed_id, c.slice_id, CAST(p.amount AS DECIMAL(38,9)) AS amount,
       CAST(round(p.amount * date_diff('day', p.effective_date, p.expiration_date)
                  / nullif(date_diff('day', p.period_eff_date::DATE, p.period_end_date::DATE), 0), 2) AS DECIMAL(18,2)) AS prorated_amount,
       p.is_onset
FROM p LEFT JOIN c USING (posting_id)
