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
snap AS (SELECT DISTINCT * FROM policy_jobs WHERE bq_load_date = (SELECT max(bq_load_date) FROM policy_jobs)),
acct AS (SELECT account_number,
                max(trans_eff_date) FILTER (WHERE transaction_status = 'Quoted') AS latest_quote_date,
                min(period_eff_date) FILTER (WHERE transaction_status = 'Bound' AND period_eff_date <= TIMESTAMP '2024-12-31' AND TIMESTAMP '2024-12-31' < period_end_date) AS inforce_date,
                max(list_position(['Draft', 'Quoted', 'Declined', 'Withdrawn', 'Bound'], transaction_status)) AS rk
         FROM snap GROUP BY account_number),
qj AS (SELECT s.account_number, ra.* FROM ra JOIN snap s ON TRY_CAST(regexp_replace(ra.quote_number, '[^0-9]', '', 'g') AS BIGINT) = TRY_CAST(s.job_number AS BIGINT)
       WHERE s.account_number IS NOT NULL),
mods AS (SELECT account_number, unnest([territory_factor, item_class_factor, deductible_factor, alarm_credit, safe_credit]) AS m FROM qj),
mm AS (SELECT account_number, coalesce(avg(m) FILTER (WHERE m <> 1.0), avg(m)) AS mean_rate_modifier FROM mods WHERE m IS NOT NULL GROUP BY ALL)
SELECT a.account_number, a.latest_quote_date, a.inforce_date,
       CASE WHEN coalesce(a.rk, 0) > 0 THEN (['Draft', 'Quoted', 'Declined', 'Withdrawn', 'Bound'])[a.rk] END AS furthest_status, mm.mean_rate_modifier
FROM acct a LEFT JOIN mm USING (account_number)
