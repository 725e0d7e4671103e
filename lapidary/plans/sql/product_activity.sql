WITH firsts AS (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY insert_id ORDER BY ingested_ts) = 1),
e AS (SELECT distinct_id, time_central, time_central::DATE AS day, CASE lower(trim(regexp_replace(replace(event, '_', ' '), ' +', ' ', 'g')))
    WHEN 'page view' THEN 'Page View'
    WHEN 'quote started' THEN 'Quote Started'
    WHEN 'quote finished' THEN 'Quote Finished'
    WHEN 'application started' THEN 'Application Started'
    WHEN 'application finished' THEN 'Application Finished'
    WHEN 'item added' THEN 'Item Added'
    WHEN 'login' THEN 'Login'
    WHEN 'claim started' THEN 'Claim Started'
    WHEN 'email open' THEN 'Email Open'
    ELSE event END AS ev FROM firsts
      WHERE distinct_id NOT IN ('0f3c9a7e51b2-4d6e8a-hot-77c1')),
nu AS (SELECT min(time_central)::DATE AS day, distinct_id FROM e GROUP BY distinct_id),
nuc AS (SELECT day, count(*) AS new_users FROM nu GROUP BY day)
SELECT d.day, count(DISTINCT distinct_id) AS active_users, count(*) FILTER (WHERE ev = 'Page View') AS page_views,
       count(*) FILTER (WHERE ev = 'Login') AS logins, coalesce(any_value(nuc.new_users), 0) AS new_users
FROM e d LEFT JOIN nuc USING (day) GROUP BY d.day
