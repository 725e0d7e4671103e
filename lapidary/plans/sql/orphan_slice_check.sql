SELECT 'orphan_child' AS check_side, slice_id AS id FROM item_slices WHERE branch_id NOT IN (SELECT job_id FROM policy_jobs WHERE job_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'childless_parent', job_id FROM policy_jobs
WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'
  AND job_id NOT IN (SELECT branch_id FROM item_slices WHERE branch_id IS NOT NULL)
