SELECT record_id, CASE WHEN len(list_filter(string_split(trim(regexp_replace(lower(business_name), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' '), lambda t: t <> '' AND t NOT IN ('the', 'and', 'inc', 'llc', 'co', 'corp', 'ltd', 'jewelers', 'jewellers', 'jewelry', 'fine', 'diamonds', 'gallery', 'gold', 'silver', 'watch'))) > 0 THEN array_to_string(list_filter(string_split(trim(regexp_replace(lower(business_name), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' '), lambda t: t <> '' AND t NOT IN ('the', 'and', 'inc', 'llc', 'co', 'corp', 'ltd', 'jewelers', 'jewellers', 'jewelry', 'fine', 'diamonds', 'gallery', 'gold', 'silver', 'watch')), ' ') END AS clean_name, nullif(trim(regexp_replace(lower(regexp_replace(regexp_replace(lower(address_line1), '(^|\s)(?:suite|ste|unit|apt)(\s.*)?$', ''), '#.*$', '')), '[^\p{L}\p{Nd}]+', ' ', 'g')), '') AS clean_address FROM firm_records
