SELECT external_place_id, count(DISTINCT lpad(substr(regexp_replace(postal_code, '\.0$', ''), 1, 5), 5, '0')) AS n_values FROM firm_records
WHERE external_place_id IS NOT NULL AND postal_code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT lpad(substr(regexp_replace(postal_code, '\.0$', ''), 1, 5), 5, '0')) > 1
