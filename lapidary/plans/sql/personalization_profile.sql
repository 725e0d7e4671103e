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
    ELSE event END AS ev FROM web_events),
agents AS (SELECT distinct_id FROM e WHERE ev = 'Application Finished' AND application_id IS NOT NULL
           GROUP BY distinct_id HAVING count(DISTINCT application_id) > 1),
k AS (SELECT * FROM e WHERE distinct_id NOT IN (SELECT distinct_id FROM agents)),
steps AS (SELECT distinct_id, max(CASE ev WHEN 'Quote Started' THEN 1 WHEN 'Quote Finished' THEN 2 WHEN 'Application Started' THEN 3
                                     WHEN 'Application Finished' THEN 4 END) AS s, max(time_central) AS last_event_ts FROM k GROUP BY ALL),
basket AS (SELECT distinct_id, trim(split_part(item_types, ',', 1)) AS basket_category FROM k WHERE item_types IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY time_central DESC, insert_id DESC, ingested_ts ASC) = 1)
SELECT s.distinct_id, CASE s.s WHEN 1 THEN 'Quote Started' WHEN 2 THEN 'Quote Finished' WHEN 3 THEN 'Application Started'
                                 WHEN 4 THEN 'Application Finished' END AS furthest_step,
       b.basket_category, s.last_event_ts
FROM steps s LEFT JOIN basket b USING (distinct_id)
