WITH s AS (SELECT ct_id, load_date, updated_ts, trim(birth_date_text) AS s FROM account_changes),
d AS (SELECT *, CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
                     WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4}') THEN try_strptime(s, '%m/%d/%Y')::DATE END AS birth_date FROM s)
SELECT ct_id, load_date, birth_date, CAST(trunc(date_diff('day', birth_date, updated_ts::DATE) / 365.25) AS INTEGER) AS age_years FROM d
