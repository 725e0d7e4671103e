WITH RECURSIVE n AS (
  SELECT record_id, CASE WHEN trim(external_place_id) <> '' THEN external_place_id END AS ext,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS ph
  FROM firm_records),
edges AS (SELECT a.record_id AS a, b.record_id AS b FROM n a JOIN n b ON (a.ext = b.ext OR a.ph = b.ph) AND a.record_id <> b.record_id),
reach(id, comp) AS (SELECT record_id, record_id FROM n UNION SELECT e.b, r.comp FROM reach r JOIN edges e ON e.a = r.id),
c AS (SELECT id, min(comp) AS comp FROM reach GROUP BY id)
SELECT id AS record_id, comp AS cluster_id, count(*) OVER (PARTITION BY comp) AS cluster_size FROM c
