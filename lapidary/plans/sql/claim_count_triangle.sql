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
claims AS (SELECT * FROM claim_headers WHERE business_type = 'Direct'),
entries AS (SELECT c.claim_number, e.history_id, lower(trim(e.status)) AS status, e.entered_ts
            FROM claims c, unnest(c.status_history) AS t(e) WHERE e.entered_ts IS NOT NULL),
firsts AS (SELECT claim_number, date_trunc('month', min(entered_ts))::DATE AS f FROM entries GROUP BY ALL),
months AS (SELECT claim_number, unnest(generate_series(f::TIMESTAMP, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))::DATE AS m FROM firsts),
per AS (
  SELECT mo.claim_number, mo.m,
    (SELECT e.status FROM entries e WHERE e.claim_number = mo.claim_number AND e.entered_ts < mo.m + INTERVAL 1 MONTH
       ORDER BY e.entered_ts DESC, e.history_id DESC LIMIT 1) AS status_now,
    EXISTS (SELECT 1 FROM entries e WHERE e.claim_number = mo.claim_number AND e.status = 'closed'
            AND e.entered_ts >= mo.m AND e.entered_ts < mo.m + INTERVAL 1 MONTH) AS closed_in_month,
    (SELECT coalesce(sum(x.paid - x.recovered), 0) FROM measures x WHERE x.claim_number = mo.claim_number AND x.cost_class = 'loss'
       AND x.accounting_ts < mo.m + INTERVAL 1 MONTH) AS cum_paid
  FROM months mo)
SELECT c.product_code, CAST(year(c.loss_date) AS INTEGER) AS accident_year, p.m AS eval_month,
       count(*) FILTER (WHERE status_now IN ('open', 'reopened')) AS open_count,
       count(*) FILTER (WHERE closed_in_month AND cum_paid <= 0) AS closed_zero_paid,
       count(*) FILTER (WHERE closed_in_month AND cum_paid > 0) AS closed_with_paid
FROM per p JOIN claims c USING (claim_number)
GROUP BY ALL
