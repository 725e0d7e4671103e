SELECT branch_id, fixed_id, count(*) AS n_slices FROM item_slices s
WHERE NOT EXISTS (SELECT 1 FROM premium_postings p WHERE p.job_id = s.branch_id AND p.fixed_id = s.fixed_id)
GROUP BY ALL
