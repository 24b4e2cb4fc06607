-- The current reference table: per key the highest-offset change, deletes applied.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
-- Timestamps are returned as UTC wall-clock time.
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM (
WITH ch AS (
  SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(unhex(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(hex(key), '(..)', '\1 ', 'g'), '([0-7][0-9A-F]) ', '\1.', 'g'), '([CD][2-9A-F]) ([89AB][0-9A-F]) ', '\1\2.', 'g'), '(E0) ([AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(E[1-9A-CEF]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(ED) ([89][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(F0) ([9AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F[1-3]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F4) (8[0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(?:F0 [9AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] |F0 [9AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] |[0-9A-F][0-9A-F] )', 'EFBFBD.', 'g'), '.', ''))) END AS delivery_id, CASE WHEN value IS NULL THEN NULL ELSE decode(unhex(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'), '([0-7][0-9A-F]) ', '\1.', 'g'), '([CD][2-9A-F]) ([89AB][0-9A-F]) ', '\1\2.', 'g'), '(E0) ([AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(E[1-9A-CEF]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(ED) ([89][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(F0) ([9AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F[1-3]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F4) (8[0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(?:F0 [9AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] |F0 [9AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] |[0-9A-F][0-9A-F] )', 'EFBFBD.', 'g'), '.', ''))) END AS item, "offset", "partition", "timestamp"
  FROM item_ref_feed WHERE key IS NOT NULL
), w AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM ch
)
SELECT delivery_id, item, "offset", "timestamp" FROM w WHERE rn = 1 AND item IS NOT NULL
) AS q
