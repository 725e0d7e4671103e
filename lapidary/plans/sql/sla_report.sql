WITH a AS (SELECT *, epoch_us(finished_ts) - epoch_us(deadline_ts) AS late FROM load_audits)
SELECT audit_id, run_id,
  CASE WHEN finished_ts IS NULL THEN 'FAILED' WHEN late <= 0 THEN 'MET' WHEN late <= 3600000000 THEN 'LATE_0_1H'
       WHEN late <= 7200000000 THEN 'LATE_1_2H' WHEN late <= 14400000000 THEN 'LATE_2_4H' ELSE 'LATE_4H_PLUS' END AS status,
  CASE WHEN finished_ts IS NULL THEN NULL WHEN late <= 0 THEN 0 ELSE CAST(floor(late / 60000000) AS BIGINT) END AS minutes_late,
  CASE WHEN load_date = last_day(load_date) THEN 'month end' END AS remark
FROM a
