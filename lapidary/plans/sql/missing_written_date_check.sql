SELECT posting_id, job_id, business_type FROM premium_postings WHERE charge_group = 'Premium' AND written_date IS NULL
