SELECT source_system, load_date, count(*) AS runs, CAST(sum(landed_count) AS BIGINT) AS landed_rows,
       CAST(sum(loaded_count) AS BIGINT) AS loaded_rows, CAST(sum(landed_bytes) AS BIGINT) AS landed_bytes
FROM load_audits GROUP BY ALL
