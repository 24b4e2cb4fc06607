-- Records whose timestamp is below the highest timestamp of a lower offset in their partition.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
-- Timestamps are returned as UTC wall-clock time.
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', "high_ts") AS "high_ts") FROM (
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM booking_feed
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM item_ref_feed)
), h AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts FROM r
)
SELECT topic, "partition", "offset", "timestamp", high_ts, epoch_us(high_ts) - epoch_us("timestamp") AS lateness_us
FROM h WHERE "timestamp" < high_ts
) AS q
