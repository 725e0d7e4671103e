WITH p AS (SELECT response_id, landed_ts, CASE WHEN coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false) THEN body ELSE regexp_replace(regexp_replace(regexp_replace(replace(body, '''', '"'), '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') END AS t
           FROM api_responses WHERE source = 'places'),
v AS (SELECT * FROM p WHERE coalesce((CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT'), false)),
c AS (SELECT json_extract_string(t, '$.place_id') AS place_id, response_id, landed_ts,
    list_filter(CAST(json_extract(t, '$.address_components') AS JSON[]), lambda c: list_contains(CAST(json_extract(c, '$.types') AS VARCHAR[]), 'street_number'))[1]->>'long_name' AS street_number,
    list_filter(CAST(json_extract(t, '$.address_components') AS JSON[]), lambda c: list_contains(CAST(json_extract(c, '$.types') AS VARCHAR[]), 'route'))[1]->>'long_name' AS route,
    list_filter(CAST(json_extract(t, '$.address_components') AS JSON[]), lambda c: list_contains(CAST(json_extract(c, '$.types') AS VARCHAR[]), 'locality'))[1]->>'long_name' AS locality,
    list_filter(CAST(json_extract(t, '$.address_components') AS JSON[]), lambda c: list_contains(CAST(json_extract(c, '$.types') AS VARCHAR[]), 'administrative_area_level_1'))[1]->>'short_name' AS state,
    list_filter(CAST(json_extract(t, '$.address_components') AS JSON[]), lambda c: list_contains(CAST(json_extract(c, '$.types') AS VARCHAR[]), 'postal_code'))[1]->>'long_name' AS postal_code,
    regexp_replace(json_extract_string(t, '$.formatted_phone_number'), '[^0-9]', '', 'g') AS phone_digits,
    TRY_CAST(json_extract(t, '$.geometry.location.lat') AS DOUBLE) AS lat,
    TRY_CAST(json_extract(t, '$.geometry.location.lng') AS DOUBLE) AS lng,
    TRY_CAST(json_extract(t, '$.rating') AS DOUBLE) AS rating,
    CAST(json_array_length(t, '$.opening_hours.periods') AS INTEGER) AS open_days
  FROM v)
SELECT place_id, response_id, street_number, route, locality, state, postal_code, phone_digits, lat, lng, rating, open_days FROM c WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY landed_ts DESC, CAST(street_number IS NULL AS INTEGER) + CAST(route IS NULL AS INTEGER) + CAST(locality IS NULL AS INTEGER) + CAST(state IS NULL AS INTEGER) + CAST(postal_code IS NULL AS INTEGER) + CAST(phone_digits IS NULL AS INTEGER) + CAST(lat IS NULL AS INTEGER) + CAST(lng IS NULL AS INTEGER) + CAST(rating IS NULL AS INTEGER) + CAST(open_days IS NULL AS INTEGER) ASC, response_id DESC) = 1
