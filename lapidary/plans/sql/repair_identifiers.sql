SELECT record_id, CASE WHEN length(split_part(regexp_replace(postal_code, '\.0$', ''), '-', 1)) >= 5 THEN split_part(regexp_replace(postal_code, '\.0$', ''), '-', 1) ELSE lpad(split_part(regexp_replace(postal_code, '\.0$', ''), '-', 1), 5, '0') END AS zip5,
       CASE WHEN regexp_replace(postal_code, '\.0$', '') LIKE '%-%' THEN CASE WHEN length(split_part(regexp_replace(postal_code, '\.0$', ''), '-', -1)) >= 4 THEN split_part(regexp_replace(postal_code, '\.0$', ''), '-', -1) ELSE lpad(split_part(regexp_replace(postal_code, '\.0$', ''), '-', -1), 4, '0') END END AS zip4,
       CASE WHEN length(regexp_replace(sic_code, '\.0$', '')) >= 8 THEN regexp_replace(sic_code, '\.0$', '') ELSE lpad(regexp_replace(sic_code, '\.0$', ''), 8, '0') END AS sic_code, CASE WHEN length(regexp_replace(naics_code, '\.0$', '')) >= 6 THEN regexp_replace(naics_code, '\.0$', '') ELSE lpad(regexp_replace(naics_code, '\.0$', ''), 6, '0') END AS naics_code
FROM firm_records
