WITH n AS (SELECT f.name AS name, count(*) AS approx_count FROM item_slices, unnest(features) AS t(f) WHERE f.name IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY approx_count DESC, name) AS INTEGER) AS rank, name, approx_count FROM n
ORDER BY approx_count DESC, name LIMIT 4
