WITH newest AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
bound AS (SELECT * FROM newest WHERE transaction_status = 'Bound'),
terms AS (SELECT * FROM bound QUALIFY row_number() OVER (PARTITION BY policy_number, term_number ORDER BY model_number, job_id) = 1),
canc AS (SELECT policy_number, term_number, min(cancel_eff_date) AS first_cancel FROM bound
         WHERE tran_type = 'Cancellation' AND cancel_eff_date IS NOT NULL GROUP BY ALL),
ends AS (SELECT last_day(make_date(2024, m, 1)) AS month_end FROM range(1, 13) AS r(m)),
live AS (SELECT t.*, e.month_end, coalesce(date_diff('day', t.original_eff_date::DATE, t.period_eff_date::DATE), 0) < 15 AS is_new
         FROM terms t CROSS JOIN ends e LEFT JOIN canc c USING (policy_number, term_number)
         WHERE t.period_eff_date <= e.month_end::TIMESTAMP AND e.month_end::TIMESTAMP < t.period_end_date
           AND (c.first_cancel IS NULL OR c.first_cancel > e.month_end::TIMESTAMP))
SELECT product_code, month_end, count(DISTINCT policy_number) AS policies_in_force,
       count(*) FILTER (WHERE is_new) AS new_business, count(*) FILTER (WHERE NOT is_new) AS renewal
FROM live GROUP BY ALL
