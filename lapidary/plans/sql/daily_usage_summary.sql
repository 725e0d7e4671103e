WITH firsts AS (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY insert_id ORDER BY ingested_ts) = 1),
e AS (SELECT *, time_central::DATE AS day, CASE lower(trim(regexp_replace(replace(event, '_', ' '), ' +', ' ', 'g')))
    WHEN 'page view' THEN 'Page View'
    WHEN 'quote started' THEN 'Quote Started'
    WHEN 'quote finished' THEN 'Quote Finished'
    WHEN 'application started' THEN 'Application Started'
    WHEN 'application finished' THEN 'Application Finished'
    WHEN 'item added' THEN 'Item Added'
    WHEN 'login' THEN 'Login'
    WHEN 'claim started' THEN 'Claim Started'
    WHEN 'email open' THEN 'Email Open'
    ELSE event END AS ev FROM firsts),
g AS (SELECT distinct_id, day, count(*) AS n_events, count(*) FILTER (WHERE ev = 'Page View') AS n_page_views,
             bool_or(ev = 'Quote Started') AS has_quote_started, bool_or(ev = 'Application Finished') AS has_application_finished
      FROM e GROUP BY ALL HAVING count(*) FILTER (WHERE ev = 'Page View') > 0),
b AS (SELECT distinct_id, day, item_types, item_values FROM e WHERE item_values IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY distinct_id, day ORDER BY time_central DESC, insert_id DESC) = 1),
v AS (SELECT distinct_id, day, item_types, item_values,
             list_filter(list_transform(string_split(item_values, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)), lambda x: x IS NOT NULL) AS vals
      FROM b)
SELECT g.*, CAST(CASE WHEN v.item_values IS NOT NULL AND v.item_types IS NOT NULL
                      THEN len(list_distinct(list_filter(list_transform(string_split(v.item_types, ','), lambda x: trim(x)), lambda x: x <> ''))) END AS INTEGER) AS n_item_types,
       list_min(v.vals) AS value_min, list_max(v.vals) AS value_max,
       CASE WHEN len(v.vals) > 0 THEN list_avg(v.vals) END AS value_mean,
       CASE WHEN len(v.vals) > 0 THEN list_sum(v.vals) END AS value_sum,
       CASE WHEN len(v.vals) > 1 THEN list_stddev_samp(v.vals) END AS value_stddev
FROM g LEFT JOIN v USING (distinct_id, day)
