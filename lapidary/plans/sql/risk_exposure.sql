WITH v AS (
  SELECT DISTINCT job_id, policy_number, term_number, model_number, tran_type, product_code,
         trans_eff_date::DATE AS eff, coalesce(job_close_date::DATE, trans_eff_date::DATE) AS close,
         period_eff_date::DATE AS period_start, period_end_date::DATE AS period_end
  FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'),
a AS (
  SELECT *, greatest(eff, close) AS close_beg,
         row_number() OVER w AS n,
         lead(greatest(eff, close)) OVER w AS next_close_beg,
         lag(tran_type) OVER w AS prev_type,
         lag(eff) OVER w AS prev_eff,
         last_value(CASE WHEN tran_type IN ('Cancellation', 'Reinstatement') THEN {'t': tran_type, 'e': eff} END IGNORE NULLS)
           OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_status,
         last_value(CASE WHEN tran_type IN ('Cancellation', 'Reinstatement') THEN {'t': tran_type, 'e': eff} END IGNORE NULLS)
           OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS governing
  FROM v WINDOW w AS (PARTITION BY policy_number, term_number ORDER BY model_number, job_id)),
b AS (
  SELECT *, coalesce(last_status.t = 'Cancellation', false) AS cancelled_before,
         CASE WHEN n = 1 OR tran_type IN ('Reinstatement', 'Cancellation') THEN eff ELSE close_beg END AS cy_begin0,
         CASE WHEN tran_type = 'Cancellation' THEN close_beg ELSE coalesce(next_close_beg, period_end) END AS cy_end0
  FROM a),
c AS (
  SELECT *,
         CASE WHEN tran_type = 'Cancellation' AND cancelled_before THEN least(eff, last_status.e) ELSE cy_begin0 END AS cy_begin1,
         CASE WHEN tran_type = 'Cancellation' AND cancelled_before THEN last_status.e ELSE cy_end0 END AS cy_end1
  FROM b),
d AS (
  SELECT *,
         CASE WHEN tran_type = 'PolicyChange' AND (close > period_end OR cancelled_before OR coalesce(next_close_beg <= close_beg, false))
              THEN cy_begin1 ELSE cy_end1 END AS cy_end2,
         coalesce(tran_type IN ('PolicyChange', 'Cancellation') AND prev_type = 'PolicyChange' AND eff < prev_eff AND close < prev_eff, false) AS out_of_sequence
  FROM c),
e AS (
  SELECT *, min(CASE WHEN out_of_sequence THEN close_beg END)
              OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cut
  FROM d),
f AS (
  SELECT *, CASE WHEN cut IS NOT NULL THEN greatest(cy_begin1, least(cy_end2, cut)) ELSE cy_end2 END AS cy_end3,
         CASE WHEN governing.t = 'Cancellation' THEN governing.e END AS gov
  FROM e),
g AS (
  SELECT *, cy_begin1 AS py_begin0,
         greatest(cy_begin1, CASE WHEN tran_type = 'Cancellation' THEN cy_begin1 ELSE least(cy_end3, coalesce(gov, period_end)) END) AS py_end0
  FROM f),
h AS (
  SELECT *, least(cy_begin1, period_end) AS cy_begin, least(py_begin0, period_end) AS py_begin,
         greatest(least(cy_begin1, period_end), least(cy_end3, period_end)) AS cy_end,
         greatest(least(py_begin0, period_end), least(py_end0, period_end)) AS py_end,
         CASE WHEN tran_type = 'Cancellation' THEN -1 ELSE 1 END AS multiplier
  FROM g),
tx AS (SELECT eff, job_id, policy_number, term_number, model_number, tran_type, product_code, period_start, period_end,
       cy_begin, cy_end, py_begin, py_end, CAST(multiplier AS INTEGER) AS multiplier,
       CAST(date_diff('day', cy_begin, cy_end) * multiplier AS INTEGER) AS cy_days, CAST(date_diff('day', py_begin, py_end) AS INTEGER) AS py_days,
       out_of_sequence,
       sum(CASE WHEN cy_begin <= DATE '2024-12-31' AND DATE '2024-12-31' <= cy_end THEN multiplier ELSE 0 END)
         OVER (PARTITION BY policy_number, term_number) >= 1 AS is_active
FROM h),
bound AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'),
sl AS (SELECT s.branch_id AS job_id, s.fixed_id, s.slice_id, s.is_inactive, coalesce(s.effective_date, b.period_eff_date) AS s_start
       FROM item_slices s JOIN bound b ON s.branch_id = b.job_id
       WHERE coalesce(s.effective_date, b.period_eff_date) <= b.trans_eff_date AND b.trans_eff_date < coalesce(s.expiration_date, b.period_end_date)
       QUALIFY row_number() OVER (PARTITION BY s.branch_id, s.fixed_id ORDER BY s_start DESC, s.slice_id DESC) = 1),
ids AS (SELECT DISTINCT tx.policy_number, tx.term_number, sl.fixed_id FROM tx JOIN sl USING (job_id)),
grid AS (SELECT tx.* EXCLUDE (is_active), ids.fixed_id, sl.is_inactive FROM tx JOIN ids USING (policy_number, term_number) LEFT JOIN sl ON sl.job_id = tx.job_id AND sl.fixed_id = ids.fixed_id),
st AS (SELECT *, coalesce(last_value(CASE WHEN tran_type IN ('Cancellation', 'Reinstatement') THEN tran_type END IGNORE NULLS) OVER so_far = 'Cancellation', false) AS cancelled
       FROM grid WINDOW so_far AS (PARTITION BY policy_number, term_number, fixed_id ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
act AS (SELECT *, NOT cancelled AND coalesce(is_inactive = 0, false) AS is_active, least(eff, cy_begin) AS effective FROM st),
p AS (SELECT *, coalesce(lag(is_active) OVER (PARTITION BY policy_number, term_number, fixed_id ORDER BY model_number, job_id), false) AS was_active,
             coalesce(last_value(CASE WHEN NOT cancelled THEN is_active END IGNORE NULLS) OVER (PARTITION BY policy_number, term_number, fixed_id
               ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS held
      FROM act),
k AS (SELECT *, CASE WHEN is_active AND NOT was_active THEN 'starts' WHEN is_active THEN 'goes on' WHEN tran_type = 'Cancellation' AND held THEN 'cancelled'
                     WHEN tran_type <> 'Cancellation' AND was_active THEN 'dropped' ELSE 'none' END AS kind FROM p),
since AS (SELECT *, last_value(CASE WHEN kind = 'starts' THEN effective END IGNORE NULLS) OVER (PARTITION BY policy_number, term_number, fixed_id
            ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS since FROM k),
b1 AS (SELECT * EXCLUDE (cy_begin, cy_end), cy_begin AS tx_begin, cy_end AS tx_end,
              CASE kind WHEN 'starts' THEN effective WHEN 'cancelled' THEN greatest(cy_begin, since) WHEN 'dropped' THEN greatest(effective, since) ELSE cy_begin END AS cy_begin
       FROM since),
b2 AS (SELECT *, greatest(cy_begin, CASE WHEN kind IN ('dropped', 'none') THEN tx_begin ELSE tx_end END) AS cy_end,
              CASE WHEN is_active THEN 1 WHEN kind = 'none' THEN 0 ELSE -1 END AS mult FROM b1),
q AS (SELECT *, date_diff('day', cy_begin, cy_end) * mult AS earned_days, greatest(0, date_diff('day', cy_begin, period_end)) AS remaining FROM b2)
SELECT job_id, policy_number, term_number, fixed_id, model_number, tran_type, is_active, cy_begin, cy_end, CAST(mult AS INTEGER) AS multiplier,
       CAST(earned_days AS INTEGER) AS earned_days,
       CAST(CASE WHEN kind = 'starts' THEN remaining WHEN was_active AND NOT is_active THEN -remaining WHEN kind = 'cancelled' THEN earned_days ELSE 0 END AS INTEGER) AS written_days,
       CAST(sum(earned_days) OVER (PARTITION BY policy_number, term_number, fixed_id ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_earned_days
FROM q
