-- Click records per link key; copies once, null keys and values dropped.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
WITH r AS (SELECT * FROM click_feed QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(unhex(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(hex(key), '(..)', '\1 ', 'g'), '([0-7][0-9A-F]) ', '\1.', 'g'), '([CD][2-9A-F]) ([89AB][0-9A-F]) ', '\1\2.', 'g'), '(E0) ([AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(E[1-9A-CEF]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(ED) ([89][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3.', 'g'), '(F0) ([9AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F[1-3]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(F4) (8[0-9A-F]) ([89AB][0-9A-F]) ([89AB][0-9A-F]) ', '\1\2\3\4.', 'g'), '(?:F0 [9AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] |F0 [9AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] |[0-9A-F][0-9A-F] )', 'EFBFBD.', 'g'), '.', ''))) END AS link_id, count(*) AS "count" FROM r
WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY 1
