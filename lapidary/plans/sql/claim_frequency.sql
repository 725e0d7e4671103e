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
x AS (SELECT job_id, policy_number, term_number, model_number, tran_type, product_code, period_start, period_end,
       cy_begin, cy_end, py_begin, py_end, CAST(multiplier AS INTEGER) AS multiplier,
       CAST(date_diff('day', cy_begin, cy_end) * multiplier AS INTEGER) AS cy_days, CAST(date_diff('day', py_begin, py_end) AS INTEGER) AS py_days,
       out_of_sequence,
       sum(CASE WHEN cy_begin <= DATE '2024-12-31' AND DATE '2024-12-31' <= cy_end THEN multiplier ELSE 0 END)
         OVER (PARTITION BY policy_number, term_number) >= 1 AS is_active
FROM h),
parts AS (SELECT product_code, cy_begin, cy_end, multiplier, unnest(range(year(cy_begin), year(cy_end - 1) + 1)) AS yr FROM x WHERE cy_end > cy_begin),
earned AS (SELECT product_code, yr AS year,
                  sum(date_diff('day', greatest(cy_begin, make_date(yr, 1, 1)), least(cy_end, make_date(yr + 1, 1, 1))) * multiplier) / 365.25 AS exposure_years
           FROM parts GROUP BY ALL),
counts AS (SELECT product_code, year(loss_date) AS year, count(*) AS claims FROM claim_headers WHERE business_type = 'Direct' GROUP BY ALL),
j AS (SELECT coalesce(e.product_code, c.product_code) AS product_code, coalesce(e.year, c.year) AS year,
             coalesce(e.exposure_years, 0.0) AS ey, coalesce(c.claims, 0) AS n
      FROM earned e FULL JOIN counts c ON e.product_code = c.product_code AND e.year = c.year)
SELECT product_code, CAST(year AS INTEGER) AS year, ey AS exposure_years, CAST(n AS BIGINT) AS claims, CASE WHEN ey > 0 THEN n / ey END AS frequency FROM j
