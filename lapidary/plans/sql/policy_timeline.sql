WITH v AS (
  SELECT DISTINCT job_id, policy_number, account_number, term_number, model_number, tran_type,
         trans_eff_date::DATE AS eff, coalesce(job_close_date::DATE, trans_eff_date::DATE) AS close, period_end_date::DATE AS period_end
  FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'),
f0 AS (
  SELECT *, CASE WHEN lag(tran_type) OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id) IS NOT DISTINCT FROM tran_type
                 THEN 0 ELSE 1 END AS new_seg
  FROM v),
s AS (
  SELECT *, sum(new_seg) OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM f0),
r2 AS (
  SELECT *, CASE WHEN tran_type = 'Cancellation' THEN min(eff) OVER (PARTITION BY policy_number, term_number, seg) ELSE eff END AS b2 FROM s),
nb AS (
  SELECT *,
         first_value(CASE WHEN tran_type <> 'PolicyChange' THEN {'t': tran_type, 'b': b2} END IGNORE NULLS)
           OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_nc,
         last_value(CASE WHEN tran_type <> 'PolicyChange' THEN {'t': tran_type, 'b': b2, 'm': model_number} END IGNORE NULLS)
           OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_nc
  FROM r2),
r14 AS (
  SELECT *,
         CASE WHEN tran_type = 'PolicyChange' AND prev_nc.t = 'Cancellation'
              THEN least(CASE WHEN next_nc.t = 'Cancellation' THEN least(b2, next_nc.b) ELSE b2 END, prev_nc.b)
              ELSE CASE WHEN tran_type = 'PolicyChange' AND next_nc.t = 'Cancellation' THEN least(b2, next_nc.b) ELSE b2 END END AS b4
  FROM nb),
nc AS (
  SELECT policy_number, term_number, model_number, tran_type, b4,
         lag(tran_type, 1) OVER w AS t1, lag(b4, 1) OVER w AS b1, lag(tran_type, 2) OVER w AS t2, lag(b4, 2) OVER w AS bb2, lag(model_number, 2) OVER w AS m2
  FROM r14 WHERE tran_type <> 'PolicyChange'
  WINDOW w AS (PARTITION BY policy_number, term_number ORDER BY model_number, job_id)),
pulls AS (
  SELECT policy_number, term_number, m2 AS m_from, model_number AS m_to, b4 AS pull FROM nc
  WHERE tran_type = 'Cancellation' AND t1 = 'Reinstatement' AND t2 = 'Cancellation' AND b4 < b1 AND b4 < bb2),
hit AS (
  SELECT r.job_id, min(p.pull) AS pull FROM r14 r JOIN pulls p ON p.policy_number = r.policy_number AND p.term_number = r.term_number
         AND r.model_number BETWEEN p.m_from AND p.m_to GROUP BY r.job_id),
fin AS (
  SELECT r.*, least(r.b4, coalesce(h.pull, r.b4)) AS "begin" FROM r14 r LEFT JOIN hit h USING (job_id))
SELECT job_id, policy_number, account_number, term_number, model_number, tran_type, eff, close, "begin",
       CASE WHEN tran_type = 'Cancellation' THEN "begin" ELSE coalesce(lead("begin") OVER o, period_end) END AS "end",
       CAST(row_number() OVER o AS INTEGER) AS timeline_order
FROM fin
WINDOW o AS (PARTITION BY policy_number, term_number ORDER BY "begin",
             CASE WHEN tran_type = 'PolicyChange' AND prev_nc.t = 'Cancellation' THEN prev_nc.m ELSE model_number END,
             CASE WHEN tran_type = 'PolicyChange' AND prev_nc.t = 'Cancellation' THEN 0 ELSE 1 END, model_number, job_id)
