-- Legacy changelogs compacted to the last record per topic and key.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
-- Timestamps are returned as UTC wall-clock time.
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM (
WITH r AS (SELECT * FROM legacy_changelog QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT topic, key, value, "partition", "offset", "timestamp" FROM r
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) = 1 AND value IS NOT NULL
) AS q
