SELECT event AS raw_event, CASE lower(trim(regexp_replace(replace(event, '_', ' '), ' +', ' ', 'g')))
    WHEN 'page view' THEN 'Page View'
    WHEN 'quote started' THEN 'Quote Started'
    WHEN 'quote finished' THEN 'Quote Finished'
    WHEN 'application started' THEN 'Application Started'
    WHEN 'application finished' THEN 'Application Finished'
    WHEN 'item added' THEN 'Item Added'
    WHEN 'login' THEN 'Login'
    WHEN 'claim started' THEN 'Claim Started'
    WHEN 'email open' THEN 'Email Open'
    ELSE event END AS canonical_event, count(*) AS n_rows FROM web_events GROUP BY event
