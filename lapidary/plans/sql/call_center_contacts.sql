WITH d AS (SELECT response_id, body FROM api_responses WHERE source = 'crm_contacts'
           AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false)),
r AS (SELECT response_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r FROM d),
c AS (SELECT response_id, r->>'id' AS contact_id, r->'properties'->>'email' AS email, r->'properties'->>'lifecyclestage' AS lifecyclestage,
             r->'properties'->>'notes' AS notes FROM r)
SELECT response_id, contact_id, email, lifecyclestage, CAST(len(regexp_extract_all(notes, '(?i)call')) AS INTEGER) AS n_calls,
       nullif(regexp_extract(notes, 'A\d{10}'), '') AS account_number, nullif(regexp_extract(notes, '\d{2}-\d{9}'), '') AS policy_number
FROM c WHERE trim(coalesce(notes, '')) <> ''
