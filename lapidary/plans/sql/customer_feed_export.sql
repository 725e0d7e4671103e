WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM account_changes ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ct_id DESC, load_date DESC) = 1)
SELECT account_id, account_number,
       coalesce(CASE lower(preferred_phone_type) WHEN 'home' THEN phone_home WHEN 'work' THEN phone_work WHEN 'mobile' THEN phone_cell END,
                phone_work, phone_home, phone_cell) AS phone,
       nullif(lower(trim(email)), '') AS email,
       substr(postal_code, 1, 5) AS zip5,
       CASE WHEN substr(postal_code, 6, 1) = '-' THEN substr(postal_code, 7, 4) END AS zip4
FROM l WHERE sys_change_operation <> 'D'
