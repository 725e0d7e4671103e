SELECT 'duplicate_line_check' AS check_name, CAST(line_id AS VARCHAR) AS key_value FROM claim_lines GROUP BY line_id HAVING count(*) > 1
UNION ALL
SELECT 'missing_written_date_check', CAST(posting_id AS VARCHAR) FROM premium_postings WHERE charge_group = 'Premium' AND written_date IS NULL
UNION ALL
SELECT 'orphan_slice_check', 'orphan_child:' || slice_id FROM item_slices WHERE branch_id NOT IN (SELECT job_id FROM policy_jobs WHERE job_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'orphan_slice_check', 'childless_parent:' || job_id FROM policy_jobs
WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'
  AND job_id NOT IN (SELECT branch_id FROM item_slices WHERE branch_id IS NOT NULL)
