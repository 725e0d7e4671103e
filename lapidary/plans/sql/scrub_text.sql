SELECT insert_id, ingested_ts, trim(replace(regexp_replace((CASE WHEN contains(replace(regexp_replace(regexp_replace(item_types, '(^|[^\p{L}])[ub]([''"])', '\1\2', 'g'), '\\x[0-9A-Fa-f]{2}', '', 'g'), '\n', ' '), 'http') THEN replace(regexp_replace(regexp_replace(item_types, '(^|[^\p{L}])[ub]([''"])', '\1\2', 'g'), '\\x[0-9A-Fa-f]{2}', '', 'g'), '\n', ' ') ELSE regexp_replace(replace(regexp_replace(regexp_replace(item_types, '(^|[^\p{L}])[ub]([''"])', '\1\2', 'g'), '\\x[0-9A-Fa-f]{2}', '', 'g'), '\n', ' '), '[$\[\]{}()]', '', 'g') END), '[''"]', '', 'g'), ', ', ',')) AS item_types, trim(replace(regexp_replace((CASE WHEN contains(replace(regexp_replace(regexp_replace(item_values, '(^|[^\p{L}])[ub]([''"])', '\1\2', 'g'), '\\x[0-9A-Fa-f]{2}', '', 'g'), '\n', ' '), 'http') THEN replace(regexp_replace(regexp_replace(item_values, '(^|[^\p{L}])[ub]([''"])', '\1\2', 'g'), '\\x[0-9A-Fa-f]{2}', '', 'g'), '\n', ' ') ELSE regexp_replace(replace(regexp_replace(regexp_replace(item_values, '(^|[^\p{L}])[ub]([''"])', '\1\2', 'g'), '\\x[0-9A-Fa-f]{2}', '', 'g'), '\n', ' '), '[$\[\]{}()]', '', 'g') END), '[''"]', '', 'g'), ', ', ',')) AS item_values FROM web_events
