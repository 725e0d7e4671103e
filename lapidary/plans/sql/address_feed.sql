WITH days AS (SELECT unnest([DATE '2024-06-30', DATE '2024-06-29']) AS d),
c AS (SELECT d, a.* FROM days JOIN account_changes a ON a.load_date <= d
      QUALIFY row_number() OVER (PARTITION BY d, account_id ORDER BY ct_id DESC, load_date DESC) = 1),
a AS (SELECT d, address_line1, address_line2, city, state,
             CASE WHEN contains(postal_code, '-') THEN left(postal_code, 5) ELSE postal_code END AS zip,
             CASE WHEN contains(postal_code, '-') THEN right(postal_code, 4) END AS zip_ext
      FROM c WHERE sys_change_operation <> 'D')
SELECT address_line1, address_line2, city, state, zip, zip_ext, count(*) FILTER (WHERE d = DATE '2024-06-30') AS n_customers,
       min(d) = DATE '2024-06-30' AS in_delta
FROM a WHERE coalesce(address_line1, address_line2, city, state, zip, zip_ext) IS NOT NULL
GROUP BY ALL HAVING max(d) = DATE '2024-06-30'
