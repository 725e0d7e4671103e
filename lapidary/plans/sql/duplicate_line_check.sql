SELECT line_id, count(*) AS n_rows FROM claim_lines GROUP BY line_id HAVING count(*) > 1
