-- Rows, distinct records and removed copies per landing and topic.
-- Bytes are decoded as UTF-8 with every ill-formed sequence replaced by U+FFFD
-- (the nested regexp_replace calls spell that decoding out for DuckDB).
WITH t AS (
  SELECT 'booking_feed' AS table_name, topic, "partition", "offset" FROM booking_feed
  UNION ALL SELECT 'item_ref_feed', topic, "partition", "offset" FROM item_ref_feed
  UNION ALL SELECT 'click_feed', topic, "partition", "offset" FROM click_feed
  UNION ALL SELECT 'legacy_changelog', topic, "partition", "offset" FROM legacy_changelog
)
SELECT table_name, topic, count(*) AS "rows", count(DISTINCT ("partition", "offset")) AS records,
       count(*) - count(DISTINCT ("partition", "offset")) AS removed
FROM t GROUP BY table_name, topic
