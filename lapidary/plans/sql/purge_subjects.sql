WITH due AS (SELECT * FROM purge_requests WHERE upper(trim(purge_flag)) = 'Y' AND purge_date IS NOT NULL
             AND trim(purge_date) <> '' AND trim(purge_date) <= '2024-12-31')
SELECT r.request_id, r.table_name,
  CAST(CASE r.table_name
    WHEN 'account_changes' THEN (SELECT count(*) FROM account_changes x WHERE CASE r.primary_key01 WHEN 'ct_id' THEN CAST(x.ct_id AS VARCHAR) WHEN 'account_id' THEN CAST(x.account_id AS VARCHAR) WHEN 'sys_change_operation' THEN CAST(x.sys_change_operation AS VARCHAR) WHEN 'account_number' THEN CAST(x.account_number AS VARCHAR) WHEN 'first_name' THEN CAST(x.first_name AS VARCHAR) WHEN 'last_name' THEN CAST(x.last_name AS VARCHAR) WHEN 'email' THEN CAST(x.email AS VARCHAR) WHEN 'phone_home' THEN CAST(x.phone_home AS VARCHAR) WHEN 'phone_work' THEN CAST(x.phone_work AS VARCHAR) WHEN 'phone_cell' THEN CAST(x.phone_cell AS VARCHAR) WHEN 'preferred_phone_type' THEN CAST(x.preferred_phone_type AS VARCHAR) WHEN 'address_line1' THEN CAST(x.address_line1 AS VARCHAR) WHEN 'address_line2' THEN CAST(x.address_line2 AS VARCHAR) WHEN 'city' THEN CAST(x.city AS VARCHAR) WHEN 'state' THEN CAST(x.state AS VARCHAR) WHEN 'postal_code' THEN CAST(x.postal_code AS VARCHAR) WHEN 'birth_date_text' THEN CAST(x.birth_date_text AS VARCHAR) END = r.entity_pk01_value
                      AND (r.primary_key02 IS NULL OR CASE r.primary_key02 WHEN 'ct_id' THEN CAST(x.ct_id AS VARCHAR) WHEN 'account_id' THEN CAST(x.account_id AS VARCHAR) WHEN 'sys_change_operation' THEN CAST(x.sys_change_operation AS VARCHAR) WHEN 'account_number' THEN CAST(x.account_number AS VARCHAR) WHEN 'first_name' THEN CAST(x.first_name AS VARCHAR) WHEN 'last_name' THEN CAST(x.last_name AS VARCHAR) WHEN 'email' THEN CAST(x.email AS VARCHAR) WHEN 'phone_home' THEN CAST(x.phone_home AS VARCHAR) WHEN 'phone_work' THEN CAST(x.phone_work AS VARCHAR) WHEN 'phone_cell' THEN CAST(x.phone_cell AS VARCHAR) WHEN 'preferred_phone_type' THEN CAST(x.preferred_phone_type AS VARCHAR) WHEN 'address_line1' THEN CAST(x.address_line1 AS VARCHAR) WHEN 'address_line2' THEN CAST(x.address_line2 AS VARCHAR) WHEN 'city' THEN CAST(x.city AS VARCHAR) WHEN 'state' THEN CAST(x.state AS VARCHAR) WHEN 'postal_code' THEN CAST(x.postal_code AS VARCHAR) WHEN 'birth_date_text' THEN CAST(x.birth_date_text AS VARCHAR) END = r.entity_pk02_value))
    WHEN 'web_events' THEN (SELECT count(*) FROM web_events x WHERE CASE r.primary_key01 WHEN 'insert_id' THEN CAST(x.insert_id AS VARCHAR) WHEN 'distinct_id' THEN CAST(x.distinct_id AS VARCHAR) WHEN 'event' THEN CAST(x.event AS VARCHAR) WHEN 'current_url' THEN CAST(x.current_url AS VARCHAR) WHEN 'acquisition_channel' THEN CAST(x.acquisition_channel AS VARCHAR) WHEN 'zip_postal_code' THEN CAST(x.zip_postal_code AS VARCHAR) WHEN 'state_province' THEN CAST(x.state_province AS VARCHAR) WHEN 'num_items' THEN CAST(x.num_items AS VARCHAR) WHEN 'total_value_of_items' THEN CAST(x.total_value_of_items AS VARCHAR) WHEN 'item_types' THEN CAST(x.item_types AS VARCHAR) WHEN 'item_values' THEN CAST(x.item_values AS VARCHAR) WHEN 'application_id' THEN CAST(x.application_id AS VARCHAR) WHEN 'properties' THEN CAST(x.properties AS VARCHAR) END = r.entity_pk01_value
                      AND (r.primary_key02 IS NULL OR CASE r.primary_key02 WHEN 'insert_id' THEN CAST(x.insert_id AS VARCHAR) WHEN 'distinct_id' THEN CAST(x.distinct_id AS VARCHAR) WHEN 'event' THEN CAST(x.event AS VARCHAR) WHEN 'current_url' THEN CAST(x.current_url AS VARCHAR) WHEN 'acquisition_channel' THEN CAST(x.acquisition_channel AS VARCHAR) WHEN 'zip_postal_code' THEN CAST(x.zip_postal_code AS VARCHAR) WHEN 'state_province' THEN CAST(x.state_province AS VARCHAR) WHEN 'num_items' THEN CAST(x.num_items AS VARCHAR) WHEN 'total_value_of_items' THEN CAST(x.total_value_of_items AS VARCHAR) WHEN 'item_types' THEN CAST(x.item_types AS VARCHAR) WHEN 'item_values' THEN CAST(x.item_values AS VARCHAR) WHEN 'application_id' THEN CAST(x.application_id AS VARCHAR) WHEN 'properties' THEN CAST(x.properties AS VARCHAR) END = r.entity_pk02_value))
    WHEN 'claim_headers' THEN (SELECT count(*) FROM claim_headers x WHERE CASE r.primary_key01 WHEN 'claim_id' THEN CAST(x.claim_id AS VARCHAR) WHEN 'claim_number' THEN CAST(x.claim_number AS VARCHAR) WHEN 'policy_number' THEN CAST(x.policy_number AS VARCHAR) WHEN 'fixed_id' THEN CAST(x.fixed_id AS VARCHAR) WHEN 'product_code' THEN CAST(x.product_code AS VARCHAR) WHEN 'business_type' THEN CAST(x.business_type AS VARCHAR) WHEN 'loss_cause' THEN CAST(x.loss_cause AS VARCHAR) WHEN 'loss_state' THEN CAST(x.loss_state AS VARCHAR) END = r.entity_pk01_value
                      AND (r.primary_key02 IS NULL OR CASE r.primary_key02 WHEN 'claim_id' THEN CAST(x.claim_id AS VARCHAR) WHEN 'claim_number' THEN CAST(x.claim_number AS VARCHAR) WHEN 'policy_number' THEN CAST(x.policy_number AS VARCHAR) WHEN 'fixed_id' THEN CAST(x.fixed_id AS VARCHAR) WHEN 'product_code' THEN CAST(x.product_code AS VARCHAR) WHEN 'business_type' THEN CAST(x.business_type AS VARCHAR) WHEN 'loss_cause' THEN CAST(x.loss_cause AS VARCHAR) WHEN 'loss_state' THEN CAST(x.loss_state AS VARCHAR) END = r.entity_pk02_value))
    ELSE 0 END AS BIGINT) AS rows_removed,
  CAST(0 AS BIGINT) AS rows_remaining
FROM due r
