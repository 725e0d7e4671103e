WITH every_job AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
snap AS (SELECT * FROM every_job WHERE agency_code IS NOT NULL),
cancelled AS (SELECT DISTINCT policy_number, term_number FROM every_job
              WHERE transaction_status = 'Bound' AND tran_type = 'Cancellation' AND cancel_eff_date::DATE <= DATE '2024-12-31'),
active AS (SELECT account_number, agency_code FROM snap b WHERE transaction_status = 'Bound'
             AND period_eff_date::DATE <= DATE '2024-12-31' AND period_end_date::DATE + 30 >= DATE '2024-12-31'
             AND NOT EXISTS (SELECT 1 FROM cancelled c WHERE c.policy_number = b.policy_number AND c.term_number = b.term_number)),
proposals AS (SELECT account_number, agency_code FROM snap WHERE transaction_status = 'Quoted'
              AND date_diff('day', trans_eff_date::DATE, DATE '2024-12-31') BETWEEN 0 AND 89),
prot AS (SELECT DISTINCT * FROM (SELECT * FROM active UNION ALL SELECT * FROM proposals)),
per AS (SELECT account_number, list_sort(list(DISTINCT agency_code)) AS agencies FROM prot GROUP BY account_number),
leads AS (SELECT DISTINCT account_number, agency_code AS lead_agency FROM snap WHERE transaction_status = 'Draft')
SELECT account_number, 'conflict' AS kind, array_to_string(agencies, ',') AS agencies, NULL::VARCHAR AS lead_agency FROM per WHERE len(agencies) >= 2
UNION ALL
SELECT l.account_number, 'warning', array_to_string(p.agencies, ','), l.lead_agency FROM leads l JOIN per p USING (account_number)
WHERE NOT list_contains(p.agencies, l.lead_agency)
