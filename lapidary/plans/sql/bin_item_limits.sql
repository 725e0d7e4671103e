SELECT slice_id, coverage_type_code,
  CASE WHEN item_limit IS NULL OR item_limit < 0 THEN NULL
       WHEN coverage_type_code = 'SCH' THEN CASE WHEN item_limit <= 1000 THEN '0-1000' WHEN item_limit <= 5000 THEN '1000-5000'
                                                 WHEN item_limit <= 25000 THEN '5000-25000' ELSE '25000+' END
       ELSE CASE WHEN item_limit <= 500 THEN '0-500' WHEN item_limit <= 2500 THEN '500-2500' ELSE '2500+' END END AS limit_band
FROM item_slices
