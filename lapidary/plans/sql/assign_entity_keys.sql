WITH c AS (SELECT record_id, external_place_id, CASE WHEN len(list_filter(string_split(trim(regexp_replace(lower(business_name), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' '), lambda t: t <> '' AND t NOT IN ('the', 'and', 'inc', 'llc', 'co', 'corp', 'ltd', 'jewelers', 'jewellers', 'jewelry', 'fine', 'diamonds', 'gallery', 'gold', 'silver', 'watch'))) > 0 THEN array_to_string(list_filter(string_split(trim(regexp_replace(lower(business_name), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' '), lambda t: t <> '' AND t NOT IN ('the', 'and', 'inc', 'llc', 'co', 'corp', 'ltd', 'jewelers', 'jewellers', 'jewelry', 'fine', 'diamonds', 'gallery', 'gold', 'silver', 'watch')), ' ') END AS cn, nullif(trim(regexp_replace(lower(regexp_replace(regexp_replace(lower(address_line1), '(^|\s)(?:suite|ste|unit|apt)(\s.*)?$', ''), '#.*$', '')), '[^\p{L}\p{Nd}]+', ' ', 'g')), '') AS ca, lpad(substr(regexp_replace(postal_code, '\.0$', ''), 1, 5), 5, '0') AS z FROM firm_records)
SELECT record_id,
       CASE WHEN external_place_id IS NOT NULL AND trim(external_place_id) <> '' THEN to_base64(unhex(sha256(external_place_id)))
            WHEN coalesce(cn, ca, z) IS NOT NULL THEN to_base64(unhex(sha256(concat_ws(' ', cn, ca, z)))) END AS place_key,
       CASE WHEN external_place_id IS NOT NULL AND trim(external_place_id) <> '' THEN 'external' ELSE 'content' END AS key_source
FROM c
