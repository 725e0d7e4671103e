WITH c AS (SELECT insert_id, ingested_ts, time_central,
                  timezone('UTC', time_central + INTERVAL 5 HOUR) AS daylight, timezone('UTC', time_central + INTERVAL 6 HOUR) AS standard
           FROM web_events),
u AS (SELECT insert_id, ingested_ts, CASE WHEN timezone('America/Chicago', daylight) = time_central THEN daylight ELSE standard END AS time_utc FROM c)
SELECT insert_id, ingested_ts, time_utc, CAST(floor((epoch_us(ingested_ts) - epoch_us(time_utc)) / 1000000) AS BIGINT) AS ingest_delay_seconds FROM u
