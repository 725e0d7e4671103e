SELECT audit_id, run_id, source_system, table_name, load_date, pull_type,
       landed_count - source_count AS source_minus_landed, loaded_count - landed_count AS landed_minus_loaded,
       CASE WHEN coalesce(landed_count - source_count = 0 AND loaded_count - landed_count = 0, false) THEN 'PASS' ELSE 'FAIL' END AS verdict,
       CASE WHEN source_count IS NULL OR loaded_count IS NULL THEN 'missing count'
            WHEN landed_count - source_count <> 0 THEN 'landing mismatch'
            WHEN loaded_count - landed_count <> 0 THEN 'load mismatch' ELSE 'ok' END AS reason
FROM load_audits
