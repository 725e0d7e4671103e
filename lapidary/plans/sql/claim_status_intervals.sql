WITH ev AS (SELECT h.claim_number, e.history_id, e.status, e.entered_ts FROM claim_headers h, unnest(h.status_history) AS t(e))
SELECT claim_number, history_id, status, entered_ts,
       coalesce(lead(entered_ts) OVER (PARTITION BY claim_number ORDER BY entered_ts, history_id) - INTERVAL 1 SECOND,
                TIMESTAMP '9999-12-31 00:00:00') AS ending_ts
FROM ev
