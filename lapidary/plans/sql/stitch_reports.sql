WITH e AS (SELECT time_central::DATE AS day, list_transform(list_filter(string_split(regexp_extract(current_url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> ''),
                            lambda p: {'key': lower(trim(url_decode(split_part(p, '=', 1)))),
                                       'value': CASE WHEN contains(p, '=') THEN url_decode(substr(p, strpos(p, '=') + 1)) END}) AS params, distinct_id, CASE lower(trim(regexp_replace(replace(event, '_', ' '), ' +', ' ', 'g')))
    WHEN 'page view' THEN 'Page View'
    WHEN 'quote started' THEN 'Quote Started'
    WHEN 'quote finished' THEN 'Quote Finished'
    WHEN 'application started' THEN 'Application Started'
    WHEN 'application finished' THEN 'Application Finished'
    WHEN 'item added' THEN 'Item Added'
    WHEN 'login' THEN 'Login'
    WHEN 'claim started' THEN 'Claim Started'
    WHEN 'email open' THEN 'Email Open'
    ELSE event END AS ev FROM web_events),
f AS (SELECT day, list_filter(params, lambda x: x.key = 'utm_source')[1].value AS utm_source, list_filter(params, lambda x: x.key = 'utm_medium')[1].value AS utm_medium, distinct_id, ev FROM e),
users AS (SELECT day, utm_source, count(DISTINCT distinct_id) AS users FROM f GROUP BY ALL),
views AS (SELECT day, utm_source, utm_medium, count(*) AS page_views FROM f WHERE ev = 'Page View' GROUP BY ALL),
quotes AS (SELECT day, utm_source, utm_medium, count(*) AS quotes_started FROM f WHERE ev = 'Quote Started' GROUP BY ALL),
uv AS (SELECT coalesce(u.day, v.day) AS day, coalesce(u.utm_source, v.utm_source) AS utm_source, u.users, v.utm_medium, v.page_views
       FROM users u FULL JOIN views v ON u.day IS NOT DISTINCT FROM v.day AND u.utm_source IS NOT DISTINCT FROM v.utm_source)
SELECT coalesce(uv.day, q.day) AS day, coalesce(uv.utm_source, q.utm_source) AS utm_source, coalesce(uv.utm_medium, q.utm_medium) AS utm_medium,
       uv.users, uv.page_views, q.quotes_started
FROM uv FULL JOIN quotes q ON uv.day IS NOT DISTINCT FROM q.day AND uv.utm_source IS NOT DISTINCT FROM q.utm_source AND uv.utm_medium IS NOT DISTINCT FROM q.utm_medium
