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
inc AS (SELECT product_code, year(accounting_ts) AS year, sum(paid - recovered + reserve - recovery_reserve) AS incurred_loss
        FROM measures WHERE business_type = 'Direct' AND cost_class = 'loss' GROUP BY ALL),
prod AS (SELECT DISTINCT job_id, product_code FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
prem AS (SELECT pr.product_code, year(coalesce(p.written_date, p.posted_ts::DATE)) AS year, sum(p.amount) AS written_premium
         FROM premium_postings p JOIN prod pr USING (job_id) WHERE p.business_type = 'Direct' AND p.charge_group = 'Premium' GROUP BY ALL),
j AS (SELECT coalesce(prem.product_code, inc.product_code) AS product_code, coalesce(prem.year, inc.year) AS year,
             CAST(coalesce(written_premium, 0) AS DECIMAL(38,9)) AS w, CAST(coalesce(incurred_loss, 0) AS DECIMAL(38,9)) AS i
      FROM prem FULL JOIN inc ON prem.product_code = inc.product_code AND prem.year = inc.year)
SELECT product_code, CAST(year AS INTEGER) AS year, w AS written_premium, i AS incurred_loss, CASE WHEN w <> 0 THEN CAST(i AS DOUBLE) / CAST(w AS DOUBLE) END AS loss_ratio
FROM j
