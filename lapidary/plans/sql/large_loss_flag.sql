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
loss AS (SELECT claim_number, product_code, date_trunc('month', accounting_ts)::DATE AS eval_month,
                paid - recovered + reserve - recovery_reserve AS reported
         FROM measures WHERE cost_class = 'loss' AND business_type = 'Direct'),
firsts AS (SELECT claim_number, product_code, min(eval_month) AS first_month FROM loss GROUP BY ALL),
agg AS (SELECT f.claim_number, f.product_code, f.first_month,
               CAST(sum(CASE WHEN l.eval_month <= f.first_month + INTERVAL 2 MONTH THEN l.reported ELSE 0 END) AS DECIMAL(38,9)) AS reported_3m
        FROM firsts f JOIN loss l USING (claim_number) GROUP BY ALL),
th AS (SELECT level_value AS product_code, min(coefficient) AS threshold FROM model_factors
       WHERE model_name = 'large_loss' AND factor_name = 'threshold' GROUP BY ALL)
SELECT a.claim_number, a.product_code, a.first_month, a.reported_3m, th.threshold,
       coalesce(a.reported_3m >= th.threshold, false) AS is_large
FROM agg a LEFT JOIN th USING (product_code)
