WITH f AS (SELECT s.slice_id, replace(regexp_replace(e.name, '[/+#|]', '_', 'g'), ' ', '') AS name, e.value
           FROM item_slices s, unnest(s.features) AS t(e)),
top AS (SELECT name FROM f WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 4),
per AS (SELECT slice_id, name, max(value) AS value FROM f WHERE name IN (SELECT name FROM top) GROUP BY ALL)
SELECT slice_id, map_from_entries(list(struct_pack(k := name, v := value) ORDER BY name)) AS attributes FROM per GROUP BY slice_id
