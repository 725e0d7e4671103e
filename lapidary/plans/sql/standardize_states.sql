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
  ('yukon', 'YT'))
SELECT a.ct_id, a.load_date,
       coalesce(n.code, CASE WHEN regexp_full_match(trim(a.state), '[A-Za-z]{2}') THEN upper(trim(a.state)) END, a.state) AS state_code
FROM account_changes a LEFT JOIN names n ON n.name = lower(trim(a.state))
