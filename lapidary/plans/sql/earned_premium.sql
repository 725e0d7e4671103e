WITH p AS (SELECT posting_id, amount, expiration_date, date_diff('day', effective_date, expiration_date) AS term_days,
                  date_diff('day', effective_date, DATE '2024-06-30') AS raw_elapsed
           FROM premium_postings WHERE business_type = 'Direct' AND charge_group = 'Premium')
SELECT posting_id, CAST(term_days AS INTEGER) AS term_days, CAST(greatest(0, least(raw_elapsed, term_days)) AS INTEGER) AS elapsed_days,
       CAST(CASE WHEN expiration_date IS NULL THEN NULL WHEN term_days = 0 THEN 0
                 ELSE round(amount * greatest(0, least(raw_elapsed, term_days)) / term_days, 2) END AS DECIMAL(18,2)) AS earned_amount
FROM p
