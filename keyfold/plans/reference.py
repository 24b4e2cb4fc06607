"""Jobs over the item reference changelog: the table now, then, and over time."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import utf8_text
from keyfold.operators.tables import changelog, instant, latest_by_key as latest, table_as_of as as_of, validity_intervals
from keyfold.session import run_dir
from keyfold.sources.landing import landing_path, read_landing, unique_records

DEFAULT_AT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
SPLIT_AT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)

# Text that starts or ends with white space.
_PADDED = r"^\s|\s$"


def item_refs(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, landing_path(root, "item_ref_feed"))


def scan_ref_records(spark: SparkSession, root: str) -> DataFrame:
    """Reference changes as keyed text, each landed record once; deletes kept."""
    src = unique_records(item_refs(spark, root), "timestamp", "key", "value")
    return src.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("delivery_id"),
        utf8_text("value").alias("item"),
        F.col("value").isNull().alias("is_delete"),
    )


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The current reference table: latest item per delivery id, deletes applied."""
    return latest(changelog(item_refs(spark, root)))


def table_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """The reference table as it stood at instant ``at``."""
    return as_of(changelog(item_refs(spark, root)), at)


def ref_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Which item each delivery id held from when until when."""
    return validity_intervals(changelog(item_refs(spark, root)))


def ref_change_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery id: changes, deletes, distinct items, first/last time, live."""
    src = unique_records(item_refs(spark, root), "key", "value", "timestamp")
    ch = src.select(utf8_text("key").alias("delivery_id"), utf8_text("value").alias("item"), "partition", "offset", "timestamp")
    return (
        ch.where(F.col("delivery_id").isNotNull())
        .groupBy("delivery_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("item").isNull()).alias("deletes"),
            F.countDistinct("item").alias("distinct_items"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.max(F.struct("offset", "partition", F.col("item").isNotNull().alias("live"))).alias("_last"),
        )
        .select("delivery_id", "changes", "deletes", "distinct_items", "first_ts", "last_ts", F.col("_last.live").alias("live"))
    )


def ref_feed_anomalies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reference records the lookup would drop, alter or mistake, one row per problem.

    The report is written as a table beside the run's other outputs and read back.
    """
    src = unique_records(item_refs(spark, root), "key", "value", "timestamp")
    key_text, value_text = utf8_text("key"), utf8_text("value")
    problems = F.array_compact(
        F.array(
            F.when(F.col("key").isNull(), F.lit("null_key")),
            F.when(F.col("key").isNotNull() & ~F.is_valid_utf8(F.col("key").cast("string")), F.lit("bad_utf8_key")),
            F.when(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")), F.lit("bad_utf8_value")),
            F.when(F.octet_length("value") == 0, F.lit("empty_item")),
            F.when(key_text.rlike(_PADDED), F.lit("padded_key")),
            F.when(value_text.rlike(_PADDED), F.lit("padded_item")),
        )
    )
    report = src.select(
        "partition",
        "offset",
        "timestamp",
        F.explode(problems).alias("problem"),
        key_text.alias("key_text"),
        value_text.alias("value_text"),
    )
    path = os.path.join(out_dir or run_dir(spark, "ref_feed_anomalies"), "item_ref_anomalies")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _state(changes: DataFrame) -> DataFrame:
    """Per key the highest-offset change, deletes kept as tombstones."""
    best = F.max(F.struct("offset", "partition", "item", "timestamp")).alias("w")
    return changes.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(best).select(
        "delivery_id",
        F.col("w.item").alias("item"),
        F.col("w.offset").alias("offset"),
        F.col("w.partition").alias("partition"),
        F.col("w.timestamp").alias("timestamp"),
        F.col("w.item").isNull().alias("deleted"),
    )


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into a stored table that keeps tombstones.

    Per key the batch's highest-offset change replaces the stored row when its
    offset is higher; a delete becomes a tombstone with its offset, so that an
    older change applied later cannot revive the key.  Keys absent from the
    batch are untouched.  Applying the same batch twice changes nothing.
    """
    incoming = _state(changes)
    s, i = stored.alias("s"), incoming.alias("i")
    joined = s.join(i, F.col("s.delivery_id") == F.col("i.delivery_id"), "full_outer")
    take_new = F.col("s.delivery_id").isNull() | (
        F.col("i.delivery_id").isNotNull() & (F.struct("i.offset", "i.partition") > F.struct("s.offset", "s.partition"))
    )
    cols = ["delivery_id", "item", "offset", "partition", "timestamp", "deleted"]
    return joined.select(*[F.when(take_new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols])


def ref_table_merge(spark: SparkSession, root: str, split_at: dt.datetime = SPLIT_AT, out_dir: str | None = None) -> DataFrame:
    """Stored reference table built from changes before ``split_at``, then merged with the rest.

    Each version of the stored table is written to its own folder; the second
    batch is merged twice to show the merge is idempotent.
    """
    out_dir = out_dir or run_dir(spark, "ref_table_merge")
    ch = changelog(item_refs(spark, root))
    cut = instant(split_at)
    v1 = os.path.join(out_dir, "item_ref_table", "v1")
    _state(ch.where(F.col("timestamp") < cut)).write.mode("overwrite").parquet(v1)
    batch2 = ch.where(F.col("timestamp") >= cut)
    v2 = os.path.join(out_dir, "item_ref_table", "v2")
    merge_changes(spark.read.parquet(v1), batch2).write.mode("overwrite").parquet(v2)
    v3 = os.path.join(out_dir, "item_ref_table", "v3")
    merge_changes(spark.read.parquet(v2), batch2).write.mode("overwrite").parquet(v3)
    final = spark.read.parquet(v3)
    return final.where(~F.col("deleted")).select("delivery_id", "item", "offset", "timestamp")
