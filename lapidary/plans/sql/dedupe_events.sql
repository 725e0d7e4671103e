SELECT insert_id, arg_min(distinct_id, ingested_ts) AS distinct_id, arg_min(event, ingested_ts) AS event,
       arg_min(time_central, ingested_ts) AS time_central, min(ingested_ts) AS ingested_ts, count(*) AS n_copies
FROM web_events GROUP BY insert_id
