"""Store changelogs of an older deployment whose state had generated names.

The older job kept its lookup table and its counts in stores whose changelog
topics carry generated names.  These jobs read those changelogs, compact them
to the final store contents, type them, and copy them to changelog topics
with explicit names so that renamed stores restore without loss.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import utf8_text
from keyfold.functions.wire import be8_to_long
from keyfold.schemas import ITEM_COUNT_STORE, ITEM_REF_STORE, LEGACY_COUNT_SUFFIX, LEGACY_REF_SUFFIX
from keyfold.session import run_dir
from keyfold.sources.landing import landing_path, read_landing, unique_records
from keyfold.sources.topics import compact

APP_PREFIX = "fleet-app"


def legacy(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, landing_path(root, "legacy_changelog"))


def compacted(changelogs: DataFrame) -> DataFrame:
    """Last record per (topic, key bytes) by offset; keys whose last value is null are dropped.

    Copies of a record are identical, so the maximum needs no de-duplication.
    """
    recs = changelogs.select("topic", "key", "offset", "partition", "timestamp", "value")
    return compact(recs, ["topic", "key"], ["offset", "partition"]).select("topic", "key", "value", "partition", "offset", "timestamp")


def count_wire_decode(spark: SparkSession, root: str) -> DataFrame:
    """Count-store changelog records decoded into item and count (null for a delete)."""
    src = legacy(spark, root).where(F.col("topic").endswith(LEGACY_COUNT_SUFFIX))
    src = unique_records(src, "timestamp", "key", "value")
    return src.select("partition", "offset", "timestamp", utf8_text("key").alias("item"), be8_to_long("value").alias("count"))


def compact_changelog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Both legacy changelogs compacted, written as one folder per topic, read back."""
    path = os.path.join(out_dir or run_dir(spark, "compact_changelog"), "compacted")
    compacted(legacy(spark, root)).write.mode("overwrite").partitionBy("topic").parquet(path)
    back = spark.read.parquet(path)
    return back.select("topic", "key", "value", "partition", "offset", "timestamp")


def store_tables(compacted_logs: DataFrame) -> DataFrame:
    """Final store contents as typed rows: ``store, key, item, count``."""
    ref = compacted_logs.where(F.col("topic").endswith(LEGACY_REF_SUFFIX)).select(
        F.lit(ITEM_REF_STORE).alias("store"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("item"),
        F.lit(None).cast("long").alias("count"),
    )
    cnt = compacted_logs.where(F.col("topic").endswith(LEGACY_COUNT_SUFFIX)).select(
        F.lit(ITEM_COUNT_STORE).alias("store"),
        utf8_text("key").alias("key"),
        F.lit(None).cast("string").alias("item"),
        be8_to_long("value").alias("count"),
    )
    return ref.unionByName(cnt)


def legacy_state_export(spark: SparkSession, root: str) -> DataFrame:
    """The legacy stores' final contents as typed tables."""
    return store_tables(compacted(legacy(spark, root)))


def renamed_topic(topic):
    """Explicit changelog topic name for a generated one."""
    return (
        F.when(topic.endswith(LEGACY_REF_SUFFIX), F.lit(f"{APP_PREFIX}-{ITEM_REF_STORE}-changelog"))
        .when(topic.endswith(LEGACY_COUNT_SUFFIX), F.lit(f"{APP_PREFIX}-{ITEM_COUNT_STORE}-changelog"))
    )


def changelog_topic_migration(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copy the compacted legacy changelogs to explicitly named topic folders.

    Keys, value bytes and partitions are copied unchanged; the old landing is
    only read.  The written record counts per topic are checked against the
    compacted input before the copy is returned.
    """
    out_dir = out_dir or run_dir(spark, "changelog_topic_migration")
    path = os.path.join(out_dir, "topics")
    comp = compacted(legacy(spark, root)).withColumn("new_topic", renamed_topic(F.col("topic")))
    comp = comp.where(F.col("new_topic").isNotNull())
    out = comp.select(F.col("new_topic").alias("topic"), "key", "value", "partition")
    out.write.mode("overwrite").partitionBy("topic").parquet(path)
    written = spark.read.parquet(path)
    expected = comp.groupBy(F.col("new_topic").alias("topic")).agg(F.count(F.lit(1)).alias("n"))
    got = written.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    mismatch = (
        expected.alias("e")
        .join(got.alias("g"), "topic", "full_outer")
        .where(~F.col("e.n").eqNullSafe(F.col("g.n")))
        .count()
    )
    if mismatch:
        raise RuntimeError("record counts of the migrated changelog topics do not match their source")
    return written.select("topic", "key", "value", "partition")
