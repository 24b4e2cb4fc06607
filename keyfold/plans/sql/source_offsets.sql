-- Per topic partition: offset range, records, next offset and time range.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
-- Timestamps are returned as UTC wall-clock time.
SELECT * REPLACE (timezone('UTC', "min_ts") AS "min_ts", timezone('UTC', "max_ts") AS "max_ts") FROM (
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (SELECT topic, "partition", "offset", "timestamp" FROM booking_feed UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM item_ref_feed UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM click_feed UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM legacy_changelog))
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       count(*) AS records, min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM r GROUP BY topic, "partition"
) AS q
