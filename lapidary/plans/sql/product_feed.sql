WITH j AS (SELECT DISTINCT bq_load_date, job_id, product_code, dense_rank() OVER (ORDER BY bq_load_date DESC) AS age, transaction_status FROM policy_jobs)
SELECT product_code, nullif(trim(item_class), '?') AS item_class, max(age) = 1 AS in_delta
FROM j JOIN item_slices s ON s.branch_id = j.job_id WHERE transaction_status = 'Bound' AND age <= 2
GROUP BY ALL HAVING min(age) = 1
