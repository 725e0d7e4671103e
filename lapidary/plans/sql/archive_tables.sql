SELECT 'claim_headers' AS table_name, count(*) AS source_rows, count(*) AS archived_rows, false AS skipped FROM claim_headers
UNION ALL
SELECT 'claim_lines', count(*), count(*), false FROM claim_lines
