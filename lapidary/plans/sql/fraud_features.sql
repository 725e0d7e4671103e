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
fin AS (SELECT * FROM e WHERE ev = 'Application Finished' AND application_id IS NOT NULL),
apps AS (SELECT application_id, arg_min(time_central, (time_central, insert_id, ingested_ts)) AS submitted_ts,
                arg_min(distinct_id, (time_central, insert_id, ingested_ts)) AS distinct_id, arg_min(properties, (time_central, insert_id, ingested_ts)) AS props
         FROM fin GROUP BY ALL),
basket AS (SELECT application_id,
                  arg_max({'ni': num_items, 'tv': total_value_of_items}, (time_central, insert_id, -epoch_us(ingested_ts))) FILTER (WHERE num_items IS NOT NULL) AS nt,
                  min(regexp_extract(current_url, '/apply/policy/([^/?#]+)/', 1)) FILTER (WHERE regexp_matches(current_url, '/apply/policy/[^/?#]+/')) AS policy_number
           FROM e WHERE application_id IN (SELECT application_id FROM apps) GROUP BY ALL),
f AS (SELECT a.application_id, a.distinct_id, a.submitted_ts, CAST(hour(a.submitted_ts) AS INTEGER) AS hour_submitted,
             TRY_CAST(trim(b.nt.ni) AS DOUBLE) AS n_items, TRY_CAST(trim(b.nt.tv) AS DOUBLE) AS total_value,
             json_extract_string(a.props, '$.browser') AS browser, TRY_CAST(json_extract_string(a.props, '$.screen_width') AS BIGINT) AS screen_width,
             b.policy_number
      FROM apps a LEFT JOIN basket b USING (application_id))
SELECT f.*, EXISTS (SELECT 1 FROM claim_headers c WHERE c.policy_number = f.policy_number
                    AND regexp_matches(lower(c.loss_cause), 'theft|crime|robbery|lost|mysterious')
                    AND c.loss_date >= f.submitted_ts AND c.loss_date <= f.submitted_ts + INTERVAL 365 DAY) AS label
FROM f
