SELECT source_system, table_name, count(*) AS runs, CAST(sum(source_count) AS BIGINT) AS source_total, CAST(sum(loaded_count) AS BIGINT) AS target_total,
       count(*) FILTER (WHERE source_count IS NULL OR loaded_count IS NULL) = 0 AND coalesce(sum(source_count) = sum(loaded_count), false) AS matched
FROM load_audits GROUP BY ALL
