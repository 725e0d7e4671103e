WITH u AS (SELECT insert_id, ingested_ts, current_url,
             list_transform(list_filter(string_split(regexp_extract(current_url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> ''),
                            lambda p: {'key': lower(trim(url_decode(split_part(p, '=', 1)))),
                                       'value': CASE WHEN contains(p, '=') THEN url_decode(substr(p, strpos(p, '=') + 1)) END}) AS params,
             url_decode(regexp_extract(current_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)) AS url_path
           FROM web_events),
s AS (SELECT *, string_split(url_path, '/') AS segs, list_position(string_split(url_path, '/'), 'policy') AS pos FROM u)
SELECT insert_id, ingested_ts,
       list_filter(params, lambda x: x.key = 'utm_source')[1].value AS utm_source,
       list_filter(params, lambda x: x.key = 'utm_medium')[1].value AS utm_medium,
       list_filter(params, lambda x: x.key = 'utm_campaign')[1].value AS utm_campaign,
       url_path,
       CASE WHEN pos > 0 THEN segs[pos + 1] END AS policy_number,
       CASE WHEN pos > 0 THEN segs[pos + 2] END AS activity
FROM s
