WITH d AS (SELECT response_id, body FROM api_responses WHERE source = 'crm_contacts' AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false)),
r AS (SELECT response_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS i FROM d)
SELECT response_id, CAST(i AS INTEGER) AS position,
       json_extract_string(body, '$.results[' || i || '].id') AS contact_id,
       json_extract_string(body, '$.results[' || i || '].properties.email') AS email,
       json_extract_string(body, '$.results[' || i || '].properties.firstname') AS firstname,
       json_extract_string(body, '$.results[' || i || '].properties.lifecyclestage') AS lifecyclestage,
       coalesce(json_type(body, '$.paging.next') NOT IN ('NULL'), false) AS has_next_page
FROM r
