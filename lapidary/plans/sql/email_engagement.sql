WITH e AS (SELECT insert_id, ingested_ts, distinct_id, time_central, CASE lower(trim(regexp_replace(replace(event, '_', ' '), ' +', ' ', 'g')))
    WHEN 'page view' THEN 'Page View'
    WHEN 'quote started' THEN 'Quote Started'
    WHEN 'quote finished' THEN 'Quote Finished'
    WHEN 'application started' THEN 'Application Started'
    WHEN 'application finished' THEN 'Application Finished'
    WHEN 'item added' THEN 'Item Added'
    WHEN 'login' THEN 'Login'
    WHEN 'claim started' THEN 'Claim Started'
    WHEN 'email open' THEN 'Email Open'
    ELSE event END AS ev, list_transform(list_filter(string_split(regexp_extract(current_url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> ''),
                            lambda p: {'key': lower(trim(url_decode(split_part(p, '=', 1)))),
                                       'value': CASE WHEN contains(p, '=') THEN url_decode(substr(p, strpos(p, '=') + 1)) END}) AS params FROM web_events),
f AS (SELECT *, lower(list_filter(params, lambda x: x.key = 'utm_medium')[1].value) AS medium, list_filter(params, lambda x: x.key = 'utm_campaign')[1].value AS camp FROM e),
g AS (SELECT *, CASE WHEN ev = 'Email Open' THEN 'open' ELSE 'click' END AS engagement FROM f WHERE ev = 'Email Open' OR medium = 'email'),
h AS (SELECT *, last_value(CASE WHEN engagement = 'click' THEN camp END IGNORE NULLS) OVER (
        PARTITION BY distinct_id ORDER BY time_central, CASE WHEN engagement = 'click' THEN 0 ELSE 1 END, insert_id, ingested_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS campaign FROM g)
SELECT insert_id, distinct_id, time_central, engagement, campaign, coalesce(contains(lower(campaign), 'winback'), false) AS is_winback FROM h
