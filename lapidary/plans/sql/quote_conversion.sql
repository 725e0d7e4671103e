WITH ra AS (WITH d AS (SELECT response_id, body FROM api_responses WHERE source = 'rating' AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), false)),
it AS (SELECT response_id, json_extract_string(body, '$.quote_number') AS quote_number, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM d),
kv AS (SELECT *, list_transform(CAST(json_extract(item, '$.inputs') AS JSON[]), lambda x: {'name': json_extract_string(x, '$.name'), 'value': json_extract_string(x, '$.value')}) AS inputs FROM it)
SELECT response_id, quote_number, CAST(json_extract(item, '$.item_number') AS BIGINT) AS item_number,
  TRY_CAST(trim(list_filter(inputs, lambda x: x.name = 'BasePremium')[1].value) AS DOUBLE) AS base_premium,
  TRY_CAST(trim(list_filter(inputs, lambda x: x.name = 'TerritoryFactor')[1].value) AS DOUBLE) AS territory_factor,
  TRY_CAST(trim(list_filter(inputs, lambda x: x.name = 'ItemClassFactor')[1].value) AS DOUBLE) AS item_class_factor,
  TRY_CAST(trim(list_filter(inputs, lambda x: x.name = 'DeductibleFactor')[1].value) AS DOUBLE) AS deductible_factor,
  TRY_CAST(trim(list_filter(inputs, lambda x: x.name = 'AlarmCredit')[1].value) AS DOUBLE) AS alarm_credit,
  TRY_CAST(trim(list_filter(inputs, lambda x: x.name = 'SafeCredit')[1].value) AS DOUBLE) AS safe_credit
FROM kv),
snap AS (SELECT DISTINCT job_id, job_number, policy_number, term_number, tran_type FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
qj AS (SELECT ra.quote_number, s.policy_number, s.term_number, s.tran_type, ra.base_premium FROM ra
       LEFT JOIN snap s ON TRY_CAST(regexp_replace(ra.quote_number, '[^0-9]', '', 'g') AS BIGINT) = TRY_CAST(s.job_number AS BIGINT)),
pq AS (SELECT quote_number, policy_number, term_number, tran_type, sum(base_premium) AS premium FROM qj GROUP BY ALL),
bt AS (SELECT DISTINCT policy_number, term_number FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs) AND transaction_status = 'Bound'),
c AS (SELECT pq.*, bt.policy_number IS NOT NULL AS converted FROM pq LEFT JOIN bt ON bt.policy_number = pq.policy_number AND bt.term_number = pq.term_number)
SELECT coalesce(tran_type, 'unknown') AS quote_type, count(*) AS quotes, count(*) FILTER (WHERE converted) AS converted_quotes,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate, avg(premium) AS mean_premium
FROM c GROUP BY ALL
