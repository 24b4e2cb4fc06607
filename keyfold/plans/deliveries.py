"""The delivery job: look up each delivery's item as of its time and count per item.

Deliveries are the good records of the booking landing, keyed by their
payload ``deliveryId``.  The item reference changelog is a table keyed by
delivery id.  Each delivery takes the item its id held at the delivery's
timestamp; deliveries without a live item are dropped.  Matched deliveries
are counted per item and the counts are published to a keyed count topic.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.payload import encode_delivery
from keyfold.functions.text import utf8_bytes
from keyfold.functions.wire import be8_to_long, long_to_be8, long_to_be8_hex
from keyfold.operators.counts import count_by, running_counts
from keyfold.operators.records import decode_bookings, delivery_struct, good
from keyfold.operators.tables import changelog, instant, join_as_of, join_snapshot as snapshot_join, latest_by_key, lookup_as_of, next_item, validity_intervals
from keyfold.plans.bookings import bookings, split_bookings
from keyfold.plans.reference import DEFAULT_AT, item_refs
from keyfold.session import run_dir, stored
from keyfold.sources.topics import publish, read_compacted


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Good decoded bookings (copies still present; the lookup drops them)."""
    return good(decode_bookings(bookings(spark, root), unique=False))


def ref_changes(spark: SparkSession, root: str) -> DataFrame:
    return changelog(item_refs(spark, root))


def matched(spark: SparkSession, root: str, dels: DataFrame | None = None) -> DataFrame:
    """Place, time and id of deliveries with the item their id held at that time (inner).

    The as-of join reads its deliveries in two branches, so they are decoded into
    a narrow table first.
    """
    d = dels if dels is not None else deliveries(spark, root)
    ids = stored(d.select("partition", "offset", "timestamp", "deliveryId"), "delivery_ids")
    return join_as_of(ids, ref_changes(spark, root))


def join_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each matched delivery with its looked-up item and the winning change's offset."""
    return matched(spark, root).select("partition", "offset", "timestamp", "deliveryId", "item", "ref_offset")


def join_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries joined to the final reference table; time plays no part."""
    d = good(decode_bookings(bookings(spark, root))).where(F.col("deliveryId").isNotNull())
    d = d.select("partition", "offset", "timestamp", "deliveryId")
    return snapshot_join(d, latest_by_key(ref_changes(spark, root)))


def enrich_field(spark: SparkSession, root: str) -> DataFrame:
    """Matched deliveries with ``item`` overwritten by the looked-up value."""
    d = stored(deliveries(spark, root).drop("item"), "deliveries")
    looked = join_as_of(d, ref_changes(spark, root))
    return looked.select(
        "partition", "offset", "deliveryId", "truckId", "numberOfTires", "destination", "item"
    )


def daily_tires_booked(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and tires per UTC day, destination and looked-up item, for planning a depot's stock."""
    booked = deliveries(spark, root).select("partition", "offset", "timestamp", "deliveryId", "destination", "numberOfTires")
    looked = join_as_of(stored(booked, "deliveries"), ref_changes(spark, root))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int")).alias("day")
    tires = F.coalesce(F.sum(F.col("numberOfTires").cast("long")), F.lit(0)).alias("tires")
    return looked.groupBy(day, "destination", "item").agg(F.count("*").alias("deliveries"), tires)


def enriched_deliveries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched feed as a JSON topic keyed by deliveryId; read it back."""
    topic_dir = os.path.join(out_dir or run_dir(spark, "enriched_deliveries"), "enriched_delivery_topic")
    e = enrich_field(spark, root)
    records = e.select(
        utf8_bytes("deliveryId").alias("key"),
        utf8_bytes(encode_delivery(delivery_struct())).alias("value"),
        "partition",
        F.col("offset").alias("source_offset"),
    )
    publish(records, topic_dir, 0)
    back = spark.read.parquet(topic_dir)
    return back.select(
        "partition",
        F.col("source_offset").alias("offset"),
        F.col("key").cast("string").alias("out_key"),
        F.col("value").cast("string").alias("out_value"),
    )


def unmatched_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Good deliveries the lookup dropped, with the reason."""
    d = stored(deliveries(spark, root).select("partition", "offset", "timestamp", "deliveryId"), "delivery_ids")
    no_id = d.where(F.col("deliveryId").isNull()).dropDuplicates(["partition", "offset"]).withColumn("reason", F.lit("null_id"))
    looked = lookup_as_of(d, ref_changes(spark, root))
    missed = looked.where(F.col("ref").isNull() | F.col("ref.item").isNull()).select(
        "partition", "offset", "timestamp", "deliveryId", F.when(F.col("ref").isNull(), "no_value").otherwise("deleted").alias("reason")
    )
    return missed.unionByName(no_id)


def late_item_matches(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries dropped for want of an item, with the first item their id held afterwards and the wait for it.

    They were booked before their reference entry arrived; the report shows what
    a re-run would win back, and how late the reference feed is.
    """
    missed = stored(unmatched_deliveries(spark, root).where(F.col("reason") != "null_id").drop("reason"), "missed_deliveries")
    found = next_item(missed, validity_intervals(ref_changes(spark, root)))
    wait = F.unix_micros("next.valid_from") - F.unix_micros("timestamp")
    return found.select("partition", "offset", "timestamp", "deliveryId", "next.item", F.col("next.valid_from").alias("matched_at"), wait.alias("wait_us"))


def count_items(matched_deliveries: DataFrame) -> DataFrame:
    return count_by(matched_deliveries, "item", "item")


def count_records(counts: DataFrame) -> DataFrame:
    """Per-item counts in the count topic's wire form."""
    return counts.select(utf8_bytes("item").alias("key"), long_to_be8("count").alias("value"))


def decode_count_records(records: DataFrame) -> DataFrame:
    return records.select(F.col("key").cast("string").alias("item"), be8_to_long("value").alias("count"))


def deliveries_per_item(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch job: decode, quarantine, look up as of time, count, publish.

    Bad payloads are written to a quarantine table; the counts are published
    to a count topic folder (UTF-8 key, 8-byte big-endian count) and the
    returned rows are that topic read back and decoded.
    """
    out_dir = out_dir or run_dir(spark, "deliveries_per_item")
    dels, _bad = split_bookings(spark, root, out_dir, ["deliveryId"])
    counts = count_items(join_as_of(dels, ref_changes(spark, root)))
    topic_dir = os.path.join(out_dir, "delivery_booked_by_item_topic")
    publish(count_records(counts), topic_dir, 0)
    return decode_count_records(read_compacted(spark, topic_dir))


def deliveries_per_item_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per item against the reference table's final snapshot.

    Deliveries are counted per id before the join, so a hot id joins as one row.
    """
    per_id = count_by(good(decode_bookings(bookings(spark, root))), "deliveryId", "deliveryId")
    joined = snapshot_join(per_id, latest_by_key(ref_changes(spark, root)))
    return joined.groupBy("item").agg(F.sum("count").alias("count"))


def item_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Counts per item as of each delivery and by the final table, and how far late changes move them."""
    as_of = count_items(matched(spark, root)).withColumnRenamed("count", "as_of")
    final = deliveries_per_item_snapshot(spark, root).withColumnRenamed("count", "final")
    both = as_of.join(final, "item", "full").select("item", *(F.coalesce(c, F.lit(0)).alias(f"count_{c}") for c in ("as_of", "final")))
    return both.withColumn("drift", F.col("count_final") - F.col("count_as_of"))


def count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an item's running count, in delivery order."""
    m = matched(spark, root).select("item", "timestamp", "partition", "offset")
    return running_counts(m, "item", tiebreak=["partition", "offset"]).select("item", "count", "timestamp", "partition", "offset")


def counts_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Per-item counts as they stood at instant ``at``."""
    m = matched(spark, root, deliveries(spark, root).where(F.col("timestamp") <= instant(at)))
    return count_items(m)


def count_wire_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per-item counts with key and value in the count topic's hex wire form."""
    counts = count_items(matched(spark, root))
    return counts.select("item", F.hex(utf8_bytes("item")).alias("key_hex"), long_to_be8_hex("count").alias("value_hex"))


def count_feed_publish(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the final counts to a count topic folder, twice; return it compacted.

    The second publish repeats the first under a new batch id; compaction
    keeps the last record per key, so the content does not change.
    """
    out_dir = out_dir or run_dir(spark, "count_feed_publish")
    topic_dir = os.path.join(out_dir, "delivery_booked_by_item_topic")
    counts_path = os.path.join(out_dir, "item_counts")
    count_items(matched(spark, root)).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    publish(count_records(counts), topic_dir, 0)
    publish(count_records(counts), topic_dir, 1)
    return read_compacted(spark, topic_dir)


class BadPayloads(Exception):
    """Raised by the strict job when any booking payload cannot be decoded."""

    def __init__(self, report: DataFrame, count: int):
        super().__init__(f"{count} booking payload(s) cannot be decoded; no counts were published")
        self.report = report
        self.count = count


def strict_deliveries_per_item(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Strict mode: validate every payload first; publish counts only if all decode.

    Raises :class:`BadPayloads`, carrying the report of bad records
    (partition, offset, reason), when any record is bad.  Otherwise runs the
    whole job and returns the published counts.
    """
    out_dir = out_dir or run_dir(spark, "deliveries_per_item_strict")
    _, bad = split_bookings(spark, root, out_dir)
    report = bad.select("partition", "offset", "reason")
    n = report.count()
    if n:
        raise BadPayloads(report, n)
    return deliveries_per_item(spark, root, out_dir)


def deliveries_per_item_strict(spark: SparkSession, root: str) -> DataFrame:
    """The strict job's report: bad records, or no rows when it published counts."""
    try:
        strict_deliveries_per_item(spark, root)
    except BadPayloads as err:
        return err.report
    return spark.createDataFrame([], "partition int, offset bigint, reason string")


# ---------------------------------------------------------------- incremental


def _ref_state(changes: DataFrame) -> DataFrame:
    """Per key the highest-offset change, tombstones kept: the carried table."""
    best = F.max(F.struct("offset", "partition", "item", "timestamp")).alias("w")
    return changes.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(best).select(
        "delivery_id", "w.offset", "w.partition", "w.item", "w.timestamp"
    )


def run_increment(
    spark: SparkSession,
    bookings_landing: DataFrame,
    ref_landing: DataFrame,
    store_dir: str,
    day: dt.date,
    done: list[str] | None = None,
) -> bool:
    """Process one UTC day: match its deliveries, carry the table and counts forward.

    The stored reference table holds, per key, the highest-offset change of all
    earlier days (deletes as tombstones).  A lookup at time ``t`` of this day
    needs only that table and this day's changes up to ``t``, so no run revises
    an earlier one.  Stored tables are written as new versions named by day and
    a ledger records processed days; a day already in the ledger is skipped.
    ``done`` is the ledger's content when the caller already holds it (and is
    kept up to date).  Returns whether the day was processed.
    """
    ledger_path = os.path.join(store_dir, "ledger")
    ledger_day = day.isoformat()
    if done is None:
        done = _ledger_days(spark, ledger_path)
    if ledger_day in done:
        return False
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    in_day = (F.col("timestamp") >= instant(start)) & (F.col("timestamp") < instant(end))
    prev = max(done) if done else None
    if prev is not None and ledger_day < prev:
        raise ValueError(f"{ledger_day} comes before {prev}, which is already counted; its deliveries would see later items")
    day_changes = changelog(ref_landing.where(in_day))
    dels = good(decode_bookings(bookings_landing.where(in_day), unique=False))
    dels = stored(dels.select("partition", "offset", "timestamp", "deliveryId"), "delivery_ids")
    if prev is not None:
        state = spark.read.parquet(os.path.join(store_dir, "item_ref_table", prev))
        counts = spark.read.parquet(os.path.join(store_dir, "item_counts", prev))
        # The carried table enters the lookup as changes just before the day starts, for the ids booked on that day.
        booked = dels.select(F.col("deliveryId").alias("delivery_id")).distinct()
        carried = state.join(booked, "delivery_id", "left_semi").withColumn("timestamp", instant(start - dt.timedelta(microseconds=1)))
        lookup_changes = carried.unionByName(day_changes.select(*carried.columns))
    else:
        state = None
        counts = spark.createDataFrame([], "item string, count bigint")
        lookup_changes = day_changes
    day_counts = count_items(join_as_of(dels, lookup_changes))
    new_counts = counts.unionByName(day_counts).groupBy("item").agg(F.sum("count").alias("count"))
    new_state = _ref_state(day_changes if state is None else state.select(*day_changes.columns).unionByName(day_changes))
    new_state.write.mode("overwrite").parquet(os.path.join(store_dir, "item_ref_table", ledger_day))
    new_counts.write.mode("overwrite").parquet(os.path.join(store_dir, "item_counts", ledger_day))
    spark.createDataFrame([(ledger_day,)], "day string").write.mode("append").parquet(ledger_path)
    done.append(ledger_day)
    return True


def _ledger_days(spark: SparkSession, ledger_path: str) -> list[str]:
    """Processed days (one short row per day) from the ledger table."""
    try:
        return sorted(r.day for r in spark.read.parquet(ledger_path).distinct().collect())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _ledger_last(spark: SparkSession, ledger_path: str) -> str | None:
    days = _ledger_days(spark, ledger_path)
    return days[-1] if days else None


def stored_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    last = _ledger_last(spark, os.path.join(store_dir, "ledger"))
    if last is None:
        return spark.createDataFrame([], "item string, count bigint")
    return spark.read.parquet(os.path.join(store_dir, "item_counts", last))


def by_day(landing: DataFrame, name: str) -> DataFrame:
    """The landing written once, partitioned by its UTC ``day``: a day's run then reads only its own files.

    Rows are dealt by range, which cuts a large day into several files and keeps small ones together.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    dated = landing.withColumn("day", day).repartitionByRange("day", "partition", "offset")
    path = run_dir(landing.sparkSession, name)
    dated.write.partitionBy("day").parquet(path)
    return landing.sparkSession.read.schema(dated.schema).parquet(path)


def feed_days(*dated: DataFrame) -> list[dt.date]:
    """The days present in any of the feeds of :func:`by_day`, in order."""
    return sorted({r.day for feed in dated for r in feed.select("day").distinct().collect()})


def deliveries_per_item_incremental(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Daily runs in day order carrying table and counts forward; equals one full run.

    The last day is run a second time to show a re-run changes nothing.
    """
    store_dir = store_dir or run_dir(spark, "deliveries_per_item_incremental")
    b, r = by_day(bookings(spark, root), "bookings_by_day"), by_day(item_refs(spark, root), "item_refs_by_day")
    days = feed_days(b, r)
    run = lambda day, *done: run_increment(spark, b.where(F.col("day") == day), r.where(F.col("day") == day), store_dir, day, *done)
    done = _ledger_days(spark, os.path.join(store_dir, "ledger"))
    for day in days:
        run(day, done)
    if days:
        run(days[-1])
    return stored_counts(spark, store_dir)


# ------------------------------------------------------------ legacy seeding


def seeded_item_counts(dels: DataFrame, changes: DataFrame, ref_seed: DataFrame, count_seed: DataFrame) -> DataFrame:
    """Counts of a job started under new names, seeded from exported stores.

    ``ref_seed`` (delivery_id, item) is each key's value before any change of
    the feed: it joins the lookup as a change ranked below every real change,
    so a delivery falls back to it only when its key has no change at or
    before the delivery.  ``count_seed`` (item, count) is added to the counts.
    """
    seed_changes = ref_seed.where(F.col("item").isNotNull()).select(
        "delivery_id",
        "item",
        F.lit(-1).cast("int").alias("partition"),
        F.lit(-1).cast("long").alias("offset"),
        F.timestamp_micros(F.lit(-(2**62))).alias("timestamp"),
        F.struct(F.lit(0).alias("seeded"), F.lit(-1).cast("long").alias("offset"), F.lit(-1).alias("partition")).alias("rank"),
    )
    real = changes.withColumn("rank", F.struct(F.lit(1).alias("seeded"), F.col("offset"), F.col("partition")))
    matched_counts = count_items(join_as_of(dels, real.unionByName(seed_changes)))
    both = matched_counts.unionByName(count_seed.where(F.col("count").isNotNull()).select("item", "count"))
    return both.groupBy("item").agg(F.sum("count").alias("count"))


def deliveries_per_item_migrated(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Start under explicit names, seeded from the legacy stores, and count the feeds.

    The legacy changelogs are exported to typed store tables (written), which
    seed the lookup and the counts; the feeds are then processed from their
    first offsets and the counts published to the count topic folder.
    """
    from keyfold.plans.legacy import legacy, store_tables, compacted
    from keyfold.schemas import ITEM_COUNT_STORE, ITEM_REF_STORE

    out_dir = out_dir or run_dir(spark, "deliveries_per_item_migrated")
    stores_path = os.path.join(out_dir, "legacy_stores")
    store_tables(compacted(legacy(spark, root))).write.mode("overwrite").partitionBy("store").parquet(stores_path)
    stores = spark.read.parquet(stores_path)
    ref_seed = stores.where(F.col("store") == ITEM_REF_STORE).select(F.col("key").alias("delivery_id"), "item")
    count_seed = stores.where(F.col("store") == ITEM_COUNT_STORE).select(F.col("key").alias("item"), "count")
    dels = stored(deliveries(spark, root).select("partition", "offset", "timestamp", "deliveryId"), "delivery_ids")
    counts = seeded_item_counts(dels, ref_changes(spark, root), ref_seed, count_seed)
    topic_dir = os.path.join(out_dir, "delivery_booked_by_item_topic")
    publish(count_records(counts), topic_dir, 0)
    return decode_count_records(read_compacted(spark, topic_dir))


# ------------------------------------------------------------------ sketches

# Items a frequent-items sketch tracks; its count error is at most about
# 3.5 / SKETCH_ITEMS of all records.
SKETCH_ITEMS = 10_000


def _top_k(df: DataFrame, col: str, k: int) -> DataFrame:
    """Frequent-items sketch over ``col``: (value, estimated count) of the top ``k``.

    The sketch is built per task and merged, in memory bounded by
    :data:`SKETCH_ITEMS` whatever the number of rows or distinct values.
    """
    agg = df.agg(F.expr(f"approx_top_k(`{col}`, {k}, {SKETCH_ITEMS})").alias("top"))
    return agg.select(F.explode("top").alias("t")).select(F.col("t.item").alias(col), F.col("t.count").alias("est"))


def approx_top_items(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Approximate ``top`` most delivered items, by a mergeable frequent-items sketch."""
    m = matched(spark, root).select("item")
    est = _top_k(m, "item", top)
    ranked = est.withColumn("rank", F.row_number().over(Window.orderBy(F.col("est").desc(), F.col("item").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "item", F.col("est").cast("long").alias("est_count"))


def approx_hot_delivery_ids(spark: SparkSession, root: str, share: float = 0.0075) -> DataFrame:
    """Delivery ids holding about ``share`` of the good bookings or more, by sketch.

    With the sketch's error well under a tenth of a percent of all records,
    every id above 1% is reported and none below 0.5%.
    """
    d = good(decode_bookings(bookings(spark, root))).where(F.col("deliveryId").isNotNull()).select("deliveryId")
    n = d.agg(F.count(F.lit(1))).scalar()
    est = _top_k(d, "deliveryId", int(2 / share))
    return est.where(F.col("est") >= F.lit(share) * n).select("deliveryId", F.col("est").cast("long").alias("est_records"))


def approx_distinct_deliveries_per_item(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct delivery ids per item, by mergeable HLL sketches."""
    m = matched(spark, root)
    return m.groupBy("item").agg(F.hll_sketch_estimate(F.hll_sketch_agg("deliveryId", lg_k)).alias("est_distinct"))
