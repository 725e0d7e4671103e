WITH lines AS (SELECT DISTINCT * FROM claim_lines),
measures AS (
  SELECT l.line_id, l.claim_number, h.business_type, h.product_code, h.loss_date AS claim_loss_date, h.fixed_id,
         h.policy_number, l.loss_date AS line_loss_date,
         CASE l.cost_type WHEN 'ClaimCost' THEN 'loss' WHEN 'DCC' THEN 'dcc' WHEN 'AO' THEN 'ao' END AS cost_class,
         CASE WHEN l.line_status IN ('voided', 'stopped') THEN l.created_ts ELSE coalesce(l.accounting_date, l.created_ts) END AS accounting_ts,
         CAST(CASE WHEN l.transaction_type = 'Reserve' THEN l.amount
                   WHEN l.transaction_type = 'Payment' AND NOT coalesce(l.does_not_erode_reserves, false) THEN -l.amount
                   ELSE 0 END AS DECIMAL(38,9)) AS reserve,
         CAST(CASE WHEN l.transaction_type = 'Payment' THEN l.amount ELSE 0 END AS DECIMAL(38,9)) AS paid,
         CAST(CASE WHEN h.business_type = 'Ceded' THEN 0
                   WHEN l.transaction_type = 'RecoveryReserve' THEN l.amount
                   WHEN l.transaction_type = 'Recovery' THEN -l.amount ELSE 0 END AS DECIMAL(38,9)) AS recovery_reserve,
         CAST(CASE WHEN h.business_type = 'Ceded' THEN 0
                   WHEN l.transaction_type = 'Recovery' THEN l.amount ELSE 0 END AS DECIMAL(38,9)) AS recovered
  FROM lines l JOIN claim_headers h ON l.claim_number = h.claim_number
),
m AS (SELECT product_code, greatest(year(claim_loss_date), 1) AS accident_year, date_trunc('month', accounting_ts)::DATE AS eval_month,
             paid, recovered, reserve, recovery_reserve
      FROM measures WHERE business_type = 'Direct' AND cost_class = 'loss' AND accounting_ts < TIMESTAMP '2025-01-01'),
mm AS (SELECT product_code, accident_year, eval_month, sum(paid) AS paid, sum(recovered) AS rec, sum(reserve) AS res, sum(recovery_reserve) AS rr
       FROM m GROUP BY ALL),
firsts AS (SELECT product_code, accident_year, min(eval_month) AS f FROM mm GROUP BY ALL),
spine AS (SELECT product_code, accident_year, unnest(generate_series(f::TIMESTAMP, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))::DATE AS eval_month FROM firsts),
tri AS (SELECT s.product_code, CAST(s.accident_year AS INTEGER) AS accident_year, s.eval_month,
       CAST(coalesce(paid, 0) AS DECIMAL(38,9)) AS paid,
       CAST(coalesce(rec, 0) AS DECIMAL(38,9)) AS recoveries,
       CAST(coalesce(paid, 0) - coalesce(rec, 0) AS DECIMAL(38,9)) AS net_paid,
       CAST(coalesce(paid, 0) - coalesce(rec, 0) + coalesce(res, 0) - coalesce(rr, 0) AS DECIMAL(38,9)) AS reported,
       CAST(sum(coalesce(res, 0)) OVER (PARTITION BY s.product_code, s.accident_year ORDER BY s.eval_month) AS DECIMAL(38,9)) AS reserve
FROM spine s LEFT JOIN mm USING (product_code, accident_year, eval_month)),
dv AS (SELECT product_code, accident_year, CAST(year(eval_month) - accident_year + 1 AS INTEGER) AS dev_year, reported FROM tri),
py AS (SELECT product_code, accident_year, dev_year, sum(reported) AS mv FROM dv WHERE dev_year >= 1 GROUP BY ALL),
cum AS (SELECT *, sum(mv) OVER (PARTITION BY product_code, accident_year ORDER BY dev_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM py),
pairs AS (SELECT a.product_code, a.dev_year, a.c AS c_from, b.c AS c_to FROM cum a JOIN cum b
          ON a.product_code = b.product_code AND a.accident_year = b.accident_year AND b.dev_year = a.dev_year + 1),
f AS (SELECT product_code, dev_year AS dev_year_from, dev_year + 1 AS dev_year_to,
             CASE WHEN sum(c_from) <> 0 THEN CAST(sum(c_to) AS DOUBLE) / CAST(sum(c_from) AS DOUBLE) END AS factor, count(*) AS n_accident_years
      FROM pairs GROUP BY ALL)
SELECT * FROM f
