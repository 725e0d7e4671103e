WITH f AS (SELECT * FROM firm_records WHERE external_place_id IS NOT NULL),
p AS (SELECT external_place_id,
             bool_or(source_system = 'policy_admin') AS insured,
             bool_or(coalesce(starts_with(CASE WHEN length(regexp_replace(sic_code, '\.0$', '')) >= 8 THEN regexp_replace(sic_code, '\.0$', '') ELSE lpad(regexp_replace(sic_code, '\.0$', ''), 8, '0') END, '005944'), false)
                     OR coalesce(CASE WHEN length(regexp_replace(naics_code, '\.0$', '')) >= 6 THEN regexp_replace(naics_code, '\.0$', '') ELSE lpad(regexp_replace(naics_code, '\.0$', ''), 6, '0') END = '448310', false)) AS coded,
             bool_or(coalesce(contains(lower(business_name), 'jewel'), false)) AS named,
             bool_or(coalesce(is_home_based, false)) AS home,
             arg_max(business_name, (loaded_ts, record_id)) AS business_name, arg_max(city, (loaded_ts, record_id)) AS city,
             arg_max(state, (loaded_ts, record_id)) AS state
      FROM f GROUP BY ALL),
k AS (SELECT *, CASE WHEN len(list_filter(string_split(trim(regexp_replace(lower(business_name), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' '), lambda t: t <> '' AND t NOT IN ('the', 'and', 'inc', 'llc', 'co', 'corp', 'ltd', 'jewelers', 'jewellers', 'jewelry', 'fine', 'diamonds', 'gallery', 'gold', 'silver', 'watch'))) > 0 THEN array_to_string(list_filter(string_split(trim(regexp_replace(lower(business_name), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' '), lambda t: t <> '' AND t NOT IN ('the', 'and', 'inc', 'llc', 'co', 'corp', 'ltd', 'jewelers', 'jewellers', 'jewelry', 'fine', 'diamonds', 'gallery', 'gold', 'silver', 'watch')), ' ') END AS cn FROM p WHERE (insured OR coded OR named) AND NOT home),
u AS (SELECT cn, count(*) AS uses FROM k GROUP BY cn)
SELECT external_place_id, business_name, city, state FROM k LEFT JOIN u USING (cn)
WHERE insured OR k.cn IS NULL OR uses <= 50
