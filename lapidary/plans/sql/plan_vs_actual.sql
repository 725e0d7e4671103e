WITH bound AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'),
prod AS (SELECT DISTINCT job_id, product_code FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
counts AS (SELECT job_close_date::DATE AS day, product_code AS segment, 'policy_count' AS measure,
                  CAST(CASE tran_type WHEN 'Cancellation' THEN -1 WHEN 'PolicyChange' THEN 0 ELSE 1 END AS DOUBLE) AS value
           FROM bound WHERE job_close_date IS NOT NULL),
dp AS (SELECT p.*, pr.product_code FROM premium_postings p LEFT JOIN prod pr USING (job_id) WHERE p.business_type = 'Direct' AND p.charge_group = 'Premium'),
written AS (SELECT coalesce(written_date, posted_ts::DATE) AS day, coalesce(product_code, 'unknown') AS segment, 'written' AS measure, CAST(amount AS DOUBLE) AS value FROM dp),
e AS (SELECT *, date_diff('day', effective_date, expiration_date) AS term, date_diff('day', effective_date, DATE '2024-12-31') AS raw FROM dp),
earned AS (SELECT effective_date AS day, coalesce(product_code, 'unknown') AS segment, 'earned' AS measure,
                  CAST(CASE WHEN expiration_date IS NULL THEN NULL WHEN term = 0 THEN 0
                            ELSE round(amount * greatest(0, least(raw, term)) / term, 2) END AS DOUBLE) AS value FROM e),
ln AS (SELECT DISTINCT * FROM claim_lines),
incurred AS (SELECT (CASE WHEN line_status IN ('voided', 'stopped') THEN created_ts ELSE coalesce(accounting_date, created_ts) END)::DATE AS day,
                    coalesce(h.product_code, 'unknown') AS segment, 'incurred' AS measure,
                    CAST(CASE WHEN transaction_type = 'Reserve' THEN amount
                              WHEN transaction_type = 'Payment' AND coalesce(does_not_erode_reserves, false) THEN amount
                              WHEN transaction_type = 'RecoveryReserve' AND h.business_type <> 'Ceded' THEN -amount ELSE 0 END AS DOUBLE) AS value
             FROM ln JOIN claim_headers h USING (claim_number)),
actual AS (SELECT day, segment, measure, sum(value) AS actual FROM (SELECT * FROM counts UNION ALL SELECT * FROM written UNION ALL SELECT * FROM earned UNION ALL SELECT * FROM incurred)
           WHERE day <= DATE '2024-12-31' GROUP BY ALL),
plan AS (SELECT CAST(day + INTERVAL 12 MONTH AS DATE) AS day, segment, measure, actual AS plan FROM actual)
SELECT coalesce(a.day, p.day) AS day, coalesce(a.segment, p.segment) AS segment, coalesce(a.measure, p.measure) AS measure,
       coalesce(a.actual, 0.0) AS actual, coalesce(p.plan, 0.0) AS plan, coalesce(a.actual, 0.0) - coalesce(p.plan, 0.0) AS variance
FROM actual a FULL JOIN plan p ON a.day = p.day AND a.segment = p.segment AND a.measure = p.measure
