WITH lines AS (SELECT DISTINCT * FROM claim_lines)
SELECT l.line_id, l.claim_number,
       CASE WHEN l.offset_of_line_id IS NULL THEN 'Original' WHEN l.is_onset THEN 'Onset' ELSE 'Offset' END AS line_type,
       CASE WHEN l.offset_of_line_id IS NULL THEN NULL
            WHEN r.line_id IS NOT NULL AND l.amount = -r.amount THEN 'Reversal' ELSE 'Move' END AS move_type,
       CASE WHEN l.line_status IN ('voided', 'stopped') THEN l.created_ts ELSE coalesce(l.accounting_date, l.created_ts) END AS accounting_ts
FROM lines l LEFT JOIN lines r ON l.offset_of_line_id = r.line_id
