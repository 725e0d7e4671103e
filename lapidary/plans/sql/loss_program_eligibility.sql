WITH bound AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'),
pol AS (SELECT DISTINCT policy_number, account_number FROM bound WHERE product_code = 'BOP' AND insured_country = 'US'),
losses AS (SELECT policy_number, count(*) AS n_water_losses, max(loss_date) AS last_loss_date FROM claim_headers
           WHERE (coalesce(contains(lower(loss_cause), 'water'), false) OR coalesce(contains(lower(loss_cause), 'flood'), false)
                  OR coalesce(contains(lower(loss_cause), 'sprinkler'), false))
             AND date_diff('day', loss_date::DATE, DATE '2024-12-31') BETWEEN 0 AND 364 GROUP BY ALL)
SELECT p.policy_number, p.account_number, l.n_water_losses, l.last_loss_date, NULL::BOOLEAN AS building_over_age, NULL::BOOLEAN AS plumbing_over_age
FROM pol p JOIN losses l USING (policy_number)
