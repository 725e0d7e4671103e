WITH d AS (SELECT response_id, body FROM api_responses WHERE source = 'appraisal' AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false)),
items AS (SELECT response_id, json_extract_string(body, '$._id') AS doc_id, unnest(range(CAST(json_array_length(body, '$.appraisal.items') AS BIGINT))) AS i, body FROM d),
st AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.appraisal.items[' || i || '].stones'), 0) AS BIGINT))) AS j FROM items)
SELECT response_id, doc_id, CAST(i AS INTEGER) AS item_position, CAST(j AS INTEGER) AS stone_position,
       CAST(json_extract(body, '$.appraisal.items[' || i || '].item_no') AS BIGINT) AS item_no,
       json_extract_string(body, '$.appraisal.items[' || i || '].stones[' || j || '].kind') AS kind,
       CAST(json_extract(body, '$.appraisal.items[' || i || '].stones[' || j || '].carat') AS DOUBLE) AS carat
FROM st
