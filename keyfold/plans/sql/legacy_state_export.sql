-- Final contents of both legacy stores as typed rows.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
WITH r AS (SELECT * FROM legacy_changelog QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) = 1)
SELECT CASE WHEN topic LIKE '%KTABLE-SOURCE-STATE-STORE-0000000002-changelog' THEN 'ITEM_REF_STORE' ELSE 'ITEM_COUNT_STORE' END AS store,
       CASE WHEN key IS NULL THEN NULL ELSE decode(unhex(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(hex(key), '(..)', '\1 ', 'g'), '([0-7][0-9A-F]) ', '\1.', 'g'), '([CD][2-9A-F]) ([89AB][0-9A-F]) ', '\1\2.', 'g'), '(E0) ([AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(E[1-9A-CEF]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(ED) ([89][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(F0) ([9AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F[1-3]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F4) (8[0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(?:F0 [9AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] |F0 [9AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] |[0-9A-F][0-9A-F] )', 'EFBFBD.', 'g'), '.', ''))) END AS key,
       CASE WHEN topic LIKE '%KTABLE-SOURCE-STATE-STORE-0000000002-changelog' THEN CASE WHEN value IS NULL THEN NULL ELSE decode(unhex(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'), '([0-7][0-9A-F]) ', '\1.', 'g'), '([CD][2-9A-F]) ([89AB][0-9A-F]) ', '\1\2.', 'g'), '(E0) ([AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(E[1-9A-CEF]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(ED) ([89][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(F0) ([9AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F[1-3]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F4) (8[0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(?:F0 [9AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] |F0 [9AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] |[0-9A-F][0-9A-F] )', 'EFBFBD.', 'g'), '.', ''))) END END AS item,
       CASE WHEN topic LIKE '%KSTREAM-AGGREGATE-STATE-STORE-0000000007-changelog' THEN CAST(CASE WHEN CAST(('0x' || hex(value)) AS UBIGINT) >= 9223372036854775808 THEN CAST(CAST(('0x' || hex(value)) AS UBIGINT) AS HUGEINT) - 18446744073709551616 ELSE CAST(CAST(('0x' || hex(value)) AS UBIGINT) AS HUGEINT) END AS BIGINT) END AS "count"
FROM last WHERE value IS NOT NULL
  AND (topic LIKE '%KTABLE-SOURCE-STATE-STORE-0000000002-changelog' OR topic LIKE '%KSTREAM-AGGREGATE-STATE-STORE-0000000007-changelog')
