WITH l AS (SELECT external_place_id, source_system, source_key FROM firm_records WHERE external_place_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY external_place_id, source_system ORDER BY loaded_ts DESC, record_id DESC) = 1)
SELECT external_place_id,
  max(source_key) FILTER (WHERE source_system = 'crm') AS crm_key,
  max(source_key) FILTER (WHERE source_system = 'policy_admin') AS policy_admin_key,
  max(source_key) FILTER (WHERE source_system = 'trade_assoc') AS trade_assoc_key,
  max(source_key) FILTER (WHERE source_system = 'directory') AS directory_key,
  max(source_key) FILTER (WHERE source_system = 'partner_portal') AS partner_portal_key,
  CASE WHEN count(*) FILTER (WHERE source_system = 'crm') > 0 THEN 'crm' WHEN count(*) FILTER (WHERE source_system = 'policy_admin') > 0 THEN 'policy_admin' WHEN count(*) FILTER (WHERE source_system = 'trade_assoc') > 0 THEN 'trade_assoc' WHEN count(*) FILTER (WHERE source_system = 'directory') > 0 THEN 'directory' WHEN count(*) FILTER (WHERE source_system = 'partner_portal') > 0 THEN 'partner_portal' END AS primary_source
FROM l GROUP BY external_place_id
