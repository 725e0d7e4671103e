WITH k AS (SELECT DISTINCT source, unnest(json_keys(body)) AS raw_name FROM api_responses
           WHERE coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false)),
b AS (SELECT source, raw_name,
             coalesce(nullif(trim(regexp_replace(regexp_replace(replace(replace(replace(lower(trim(raw_name)), '#', 'num'), '$', ''), '?', ''),
                                                               '[^\w]+', '_', 'g'), '_+', '_', 'g'), '_'), ''), 'column') AS base FROM k),
n AS (SELECT *, row_number() OVER (PARTITION BY source, base ORDER BY raw_name) - 1 AS i FROM b)
SELECT source, raw_name, CASE WHEN i = 0 THEN base ELSE base || '_' || i END AS column_name FROM n
