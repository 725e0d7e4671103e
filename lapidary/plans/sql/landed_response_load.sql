SELECT response_id, source, page_number, CAST(timezone('UTC', landed_ts) AS DATE) AS landed_date,
       NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false) AS is_corrupt, CAST(length(body) AS BIGINT) AS body_chars
FROM api_responses
