WITH nb AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)
            AND transaction_status = 'Bound' AND tran_type = 'Submission'),
latest AS (SELECT * FROM account_changes WHERE load_date <= DATE '2024-12-31'
           QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ct_id DESC, load_date DESC) = 1),
acc AS (SELECT account_number, lower(trim((CASE WHEN email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(email) IN ('none', 'nan', 'na') THEN NULL ELSE email END))) AS em FROM latest WHERE sys_change_operation <> 'D'),
refs AS (SELECT lower(trim((CASE WHEN email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(email) IN ('none', 'nan', 'na') THEN NULL ELSE email END))) AS em, account_number AS ref_account, updated_ts AS ref_ts FROM account_changes
         WHERE sys_change_operation = 'I' AND lower(trim((CASE WHEN email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(email) IN ('none', 'nan', 'na') THEN NULL ELSE email END))) IS NOT NULL),
q AS (SELECT n.job_id, arg_min({'ts': r.ref_ts, 'acct': r.ref_account}, (r.ref_ts, r.ref_account)) AS ref
      FROM nb n JOIN acc a ON a.account_number = n.account_number JOIN refs r ON r.em = a.em
      WHERE r.ref_ts <= coalesce(n.job_close_date, n.trans_eff_date) AND r.ref_account IS DISTINCT FROM n.account_number GROUP BY n.job_id),
j AS (SELECT n.*, q.ref, CASE WHEN (CASE WHEN n.source_of_business IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(n.source_of_business) IN ('none', 'nan', 'na') THEN NULL ELSE n.source_of_business END) = '?' THEN NULL ELSE (CASE WHEN n.source_of_business IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(n.source_of_business) IN ('none', 'nan', 'na') THEN NULL ELSE n.source_of_business END) END AS sob FROM nb n LEFT JOIN q USING (job_id))
SELECT job_id, policy_number, account_number, job_close_date,
       CASE WHEN agency_code IS NOT NULL THEN 'Agency' WHEN ref IS NOT NULL THEN 'Referral' WHEN sob IS NOT NULL THEN 'Direct' ELSE 'Unknown' END AS channel,
       CASE WHEN agency_code IS NOT NULL THEN agency_code WHEN ref IS NOT NULL THEN ref.acct WHEN sob IS NOT NULL THEN sob ELSE 'Unknown' END AS sub_channel
FROM j
