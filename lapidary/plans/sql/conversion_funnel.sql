WITH e AS (SELECT *, CASE lower(trim(regexp_replace(replace(event, '_', ' '), ' +', ' ', 'g')))
    WHEN 'page view' THEN 'Page View'
    WHEN 'quote started' THEN 'Quote Started'
    WHEN 'quote finished' THEN 'Quote Finished'
    WHEN 'application started' THEN 'Application Started'
    WHEN 'application finished' THEN 'Application Finished'
    WHEN 'item added' THEN 'Item Added'
    WHEN 'login' THEN 'Login'
    WHEN 'claim started' THEN 'Claim Started'
    WHEN 'email open' THEN 'Email Open'
    ELSE event END AS ev, split_part(zip_postal_code, '-', 1) AS z, coalesce(state_province, 'None') AS st,
             TRY_CAST(trim(num_items) AS DOUBLE) AS n, TRY_CAST(trim(total_value_of_items) AS DOUBLE) AS v FROM web_events),
o AS (SELECT *,
        lag(z) OVER w AS pz, lag(n) OVER w AS pn, lag(v) OVER w AS pv
      FROM e WINDOW w AS (PARTITION BY distinct_id ORDER BY z ASC NULLS FIRST, st ASC NULLS FIRST, n ASC NULLS FIRST, v ASC NULLS FIRST,
                          time_central ASC NULLS FIRST, insert_id ASC NULLS FIRST, ingested_ts ASC NULLS FIRST)),
t AS (SELECT *, CAST(ev = 'Quote Started' OR coalesce(pz <> z, false) OR coalesce(pn <> n, false) OR coalesce(pv <> v, false) AS INTEGER) AS trig FROM o),
s AS (SELECT *, 1 + sum(trig) OVER (PARTITION BY distinct_id ORDER BY z ASC NULLS FIRST, st ASC NULLS FIRST, n ASC NULLS FIRST, v ASC NULLS FIRST,
                          time_central ASC NULLS FIRST, insert_id ASC NULLS FIRST, ingested_ts ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number FROM t),
g AS (SELECT distinct_id, session_number,
        max(time_central) FILTER (WHERE ev = 'Quote Started') AS quote_started_ts,
        max(time_central) FILTER (WHERE ev = 'Quote Finished') AS quote_finished_ts,
        max(time_central) FILTER (WHERE ev = 'Application Started') AS application_started_ts,
        max(time_central) FILTER (WHERE ev = 'Application Finished') AS application_finished_ts,
        arg_min(acquisition_channel, (time_central, insert_id, ingested_ts)) FILTER (WHERE acquisition_channel IS NOT NULL) AS acquisition_channel,
        arg_min(zip_postal_code, (time_central, insert_id, ingested_ts)) FILTER (WHERE zip_postal_code IS NOT NULL) AS zip_postal_code,
        arg_min(state_province, (time_central, insert_id, ingested_ts)) FILTER (WHERE state_province IS NOT NULL) AS state_province
      FROM s GROUP BY ALL)
SELECT distinct_id, CAST(session_number AS BIGINT) AS session_number, quote_started_ts, quote_finished_ts, application_started_ts, application_finished_ts,
       coalesce(CAST(floor((epoch_us(quote_finished_ts) - epoch_us(quote_started_ts)) / 1000000) AS BIGINT), 0) AS secs_quote,
       coalesce(CAST(floor((epoch_us(application_started_ts) - epoch_us(quote_finished_ts)) / 1000000) AS BIGINT), 0) AS secs_to_application,
       coalesce(CAST(floor((epoch_us(application_finished_ts) - epoch_us(application_started_ts)) / 1000000) AS BIGINT), 0) AS secs_application,
       application_finished_ts IS NOT NULL AS converted, acquisition_channel, zip_postal_code, state_province
FROM g WHERE coalesce(quote_started_ts, quote_finished_ts, application_started_ts, application_finished_ts) IS NOT NULL
