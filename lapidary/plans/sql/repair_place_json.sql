WITH p AS (SELECT response_id, body, coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false) AS valid_before FROM api_responses WHERE source = 'places'),
r AS (SELECT *, CASE WHEN valid_before THEN body ELSE regexp_replace(regexp_replace(regexp_replace(replace(body, '''', '"'), '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') END AS fixed FROM p)
SELECT response_id, valid_before, coalesce((CASE WHEN json_valid(fixed) THEN json_type(fixed) END = 'OBJECT'), false) AS valid_after,
       CASE WHEN coalesce((CASE WHEN json_valid(fixed) THEN json_type(fixed) END = 'OBJECT'), false) THEN json_extract_string(fixed, '$.place_id') END AS place_id
FROM r
