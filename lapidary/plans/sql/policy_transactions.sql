WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound'),
prods AS (SELECT account_number, string_agg(DISTINCT product_code, ',' ORDER BY product_code) AS account_products FROM bound GROUP BY ALL)
SELECT job_id, policy_number, b.account_number, job_number, tran_type, term_number, model_number, product_code,
       sha256('GWPC_' || job_number) AS transaction_key,
       CAST(round(CAST(date_diff('day', original_eff_date::DATE, trans_eff_date::DATE) AS DECIMAL(18,6)) / 365, 0) AS BIGINT) AS tenure_years,
       account_products
FROM bound b LEFT JOIN prods p ON b.account_number = p.account_number
