SELECT ct_id, load_date, CASE WHEN email IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(email) IN ('none', 'nan', 'na') THEN NULL ELSE email END AS email, CASE WHEN birth_date_text IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(birth_date_text) IN ('none', 'nan', 'na') THEN NULL ELSE birth_date_text END AS birth_date_text, CASE WHEN preferred_phone_type IN ('', ' ', '-', '/', 'ZZ', '(not set)', '(entrance)', '(none)', '(direct)', '(not provided)') OR lower(preferred_phone_type) IN ('none', 'nan', 'na') THEN NULL ELSE preferred_phone_type END AS preferred_phone_type FROM account_changes
