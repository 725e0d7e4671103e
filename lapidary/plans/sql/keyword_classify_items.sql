WITH kw AS (SELECT factor_name AS cls, lower(level_value) AS word FROM model_factors
            WHERE model_name = 'keyword' AND factor_name IS NOT NULL AND level_value IS NOT NULL AND level_value <> ''),
classes AS (SELECT DISTINCT cls FROM kw),
c AS (SELECT s.slice_id, k.cls,
             sum(CAST((length(lower(s.description)) - length(replace(lower(s.description), k.word, ''))) / length(k.word) AS BIGINT)) AS n
      FROM item_slices s CROSS JOIN kw k GROUP BY ALL),
m AS (SELECT slice_id, max(n) AS best FROM c GROUP BY ALL)
SELECT s.slice_id,
       CASE WHEN s.description IS NULL OR coalesce(m.best, 0) = 0 THEN 'other'
            ELSE (SELECT string_agg(c.cls, '_' ORDER BY c.cls) FROM c WHERE c.slice_id = s.slice_id AND c.n = m.best) END AS keyword_class,
       CASE WHEN s.description IS NULL OR coalesce(m.best, 0) = 0 THEN 0 ELSE m.best END AS max_count
FROM item_slices s LEFT JOIN m USING (slice_id)
