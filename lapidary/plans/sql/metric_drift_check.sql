WITH firsts AS (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY insert_id ORDER BY ingested_ts) = 1),
daily AS (SELECT time_central::DATE AS day, count(*) AS n FROM firsts GROUP BY ALL)
SELECT a.day, a.n AS n_events, b.n AS n_events_7d_before, a.n / b.n AS ratio
FROM daily a JOIN daily b ON b.day = a.day - INTERVAL 7 DAY
WHERE a.n / b.n < 0.5 OR a.n / b.n > 2.0
