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
m AS (SELECT * FROM measures WHERE accounting_ts < TIMESTAMP '2025-01-01'),
pc AS (SELECT policy_number, claim_number, sum(paid - recovered) AS net_paid, max(accounting_ts) AS last_activity FROM m GROUP BY ALL)
SELECT policy_number, count(*) AS claims_total, CAST(round(CAST(sum(net_paid) AS DOUBLE) / 100, 0) * 100 AS DECIMAL(18,0)) AS paid_total,
       count(*) FILTER (WHERE last_activity >= TIMESTAMP '2020-01-01') AS claims_5y,
       CAST(round(CAST(sum(net_paid) FILTER (WHERE last_activity >= TIMESTAMP '2020-01-01') AS DOUBLE) / 100, 0) * 100 AS DECIMAL(18,0)) AS paid_5y,
       count(*) FILTER (WHERE last_activity >= TIMESTAMP '2024-01-01') AS claims_current,
       CAST(round(CAST(sum(net_paid) FILTER (WHERE last_activity >= TIMESTAMP '2024-01-01') AS DOUBLE) / 100, 0) * 100 AS DECIMAL(18,0)) AS paid_current
FROM pc GROUP BY policy_number
