SELECT CAST(timezone('UTC', loaded_ts) AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE external_place_id IS NULL OR trim(external_place_id) = '') AS missing_key_rows
FROM firm_records GROUP BY ALL
