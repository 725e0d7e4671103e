WITH names(name, code) AS (VALUES
  ('alabama', 'AL'),
  ('alaska', 'AK'),
  ('arizona', 'AZ'),
  ('arkansas', 'AR'),
  ('california', 'CA'),
  ('colorado', 'CO'),
  ('connecticut', 'CT'),
  ('delaware', 'DE'),
  ('florida', 'FL'),
  ('georgia', 'GA'),
  ('hawaii', 'HI'),
  ('idaho', 'ID'),
  ('illinois', 'IL'),
  ('indiana', 'IN'),
  ('iowa', 'IA'),
  ('kansas', 'KS'),
  ('kentucky', 'KY'),
  ('louisiana', 'LA'),
  ('maine', 'ME'),
  ('maryland', 'MD'),
  ('massachusetts', 'MA'),
  ('michigan', 'MI'),
  ('minnesota', 'MN'),
  ('mississippi', 'MS'),
  ('missouri', 'MO'),
  ('montana', 'MT'),
  ('nebraska', 'NE'),
  ('nevada', 'NV'),
  ('new hampshire', 'NH'),
  ('new jersey', 'NJ'),
  ('new mexico', 'NM'),
  ('new york', 'NY'),
  ('north carolina', 'NC'),
  ('north dakota', 'ND'),
  ('ohio', 'OH'),
  ('oklahoma', 'OK'),
  ('oregon', 'OR'),
  ('pennsylvania', 'PA'),
  ('rhode island', 'RI'),
  ('south carolina', 'SC'),
  ('south dakota', 'SD'),
  ('tennessee', 'TN'),
  ('texas', 'TX'),
  ('utah', 'UT'),
  ('vermont', 'VT'),
  ('virginia', 'VA'),
  ('washington', 'WA'),
  ('west virginia', 'WV'),
  ('wisconsin', 'WI'),
  ('wyoming', 'WY'),
  ('district of columbia', 'DC'),
  ('alberta', 'AB'),
  ('british columbia', 'BC'),
  ('manitoba', 'MB'),
  ('new brunswick', 'NB'),
  ('newfoundland and labrador', 'NL'),
  ('northwest territories', 'NT'),
  ('nova scotia', 'NS'),
  ('nunavut', 'NU'),
  ('ontario', 'ON'),
  ('prince edward island', 'PE'),
  ('quebec', 'QC'),
  ('saskatchewan', 'SK'),
  ('yukon', 'YT')),
latest AS (SELECT * FROM account_changes WHERE load_date <= DATE '9999-12-31'
           QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ct_id DESC, load_date DESC) = 1),
accounts AS (SELECT 'accounts' AS source_system, CAST(account_number AS VARCHAR) AS source_key, 'account holder' AS role,
                    trim(concat_ws(' ', first_name, last_name)) AS full_name, (CASE WHEN contains(lower(trim((CASE WHEN email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(email) IN ('none', 'nan', 'na') THEN NULL ELSE email END))), '@') THEN lower(trim((CASE WHEN email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(email) IN ('none', 'nan', 'na') THEN NULL ELSE email END))) END) AS email,
                    (CASE WHEN length(regexp_replace(coalesce(phone_cell, phone_home, phone_work), '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(coalesce(phone_cell, phone_home, phone_work), '[^0-9]', '', 'g'), 10) END) AS phone_digits, address_line1, city,
                    coalesce(nm.code, CASE WHEN regexp_full_match(trim(l.state), '[A-Za-z]{2}') THEN upper(trim(l.state)) END, l.state) AS state_code, lpad(substr(regexp_replace(postal_code, '\.0$', ''), 1, 5), 5, '0') AS zip5
             FROM latest l LEFT JOIN names nm ON nm.name = lower(trim(l.state)) WHERE sys_change_operation <> 'D'),
d AS (SELECT response_id, body FROM api_responses WHERE source = 'crm_contacts' AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false)),
r AS (SELECT unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r FROM d),
crm AS (SELECT 'crm', r->>'id', coalesce(r->'properties'->>'lifecyclestage', 'contact'), trim(r->'properties'->>'firstname'),
               (CASE WHEN contains(lower(trim((CASE WHEN (r->'properties'->>'email') IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower((r->'properties'->>'email')) IN ('none', 'nan', 'na') THEN NULL ELSE (r->'properties'->>'email') END))), '@') THEN lower(trim((CASE WHEN (r->'properties'->>'email') IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower((r->'properties'->>'email')) IN ('none', 'nan', 'na') THEN NULL ELSE (r->'properties'->>'email') END))) END), NULL, NULL, NULL, NULL, NULL FROM r),
cc AS (SELECT claim_number, unnest(contacts) AS c, unnest(range(len(contacts))) AS pos FROM claim_headers),
claims AS (SELECT 'claims', claim_number || ':' || pos, lower(trim(c.role)), trim(c.name), (CASE WHEN contains(lower(trim((CASE WHEN c.email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(c.email) IN ('none', 'nan', 'na') THEN NULL ELSE c.email END))), '@') THEN lower(trim((CASE WHEN c.email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(c.email) IN ('none', 'nan', 'na') THEN NULL ELSE c.email END))) END), (CASE WHEN length(regexp_replace(c.phone, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(c.phone, '[^0-9]', '', 'g'), 10) END), NULL, NULL, NULL, NULL FROM cc),
agencies AS (SELECT DISTINCT 'agencies', agency_code, 'agency', agency_code, NULL, NULL, NULL, NULL, NULL, NULL FROM policy_jobs WHERE agency_code IS NOT NULL),
p AS (SELECT * FROM accounts UNION ALL SELECT * FROM crm UNION ALL SELECT * FROM claims UNION ALL SELECT * FROM agencies)
SELECT *, CASE WHEN coalesce(email, phone_digits, CASE WHEN full_name IS NOT NULL THEN concat_ws('|', lower(full_name), zip5) END) IS NOT NULL
               THEN to_base64(unhex(sha256(coalesce(email, phone_digits, CASE WHEN full_name IS NOT NULL THEN concat_ws('|', lower(full_name), zip5) END)))) END AS party_key
FROM p
