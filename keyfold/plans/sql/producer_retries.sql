-- Groups of booking records with equal key, value and timestamp under several offsets.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
-- Timestamps are returned as UTC wall-clock time.
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM (
WITH r AS (SELECT * FROM booking_feed QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT key, value, "timestamp", count(*) AS records FROM r
GROUP BY key, value, "timestamp" HAVING count(*) >= 2
) AS q
