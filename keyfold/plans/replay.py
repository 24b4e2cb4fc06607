"""Replay of quarantined bookings whose payloads the producer has corrected.

The delivery job sets records aside that it cannot decode.  A replay decodes
the corrected payloads, matches the repaired deliveries at their own time and
adds them to the published counts.  Repaired records leave the quarantine, so a
correction that comes again, or one for a record that was never bad, finds
nothing to replace and changes nothing.

Each replay writes new versions beside the old ones, under its own number, and is done
once its line in the ledger is written.  One that fails before leaves the
versions in force as they are, and the next run writes the same number again.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.payload import decode_payloads
from keyfold.operators.tables import join_as_of
from keyfold.plans.bookings import split_bookings
from keyfold.plans.deliveries import count_items, count_records, decode_count_records, ref_changes
from keyfold.schemas import COUNT_TOPIC, FIX_ENVELOPE
from keyfold.session import run_dir
from keyfold.sources.landing import landing_path
from keyfold.sources.topics import compact, publish, read_topic


class Store(NamedTuple):
    """Where a job keeps its published counts, its quarantine and its replays."""

    spark: SparkSession
    folder: str

    @property
    def topic(self) -> str:
        return os.path.join(self.folder, COUNT_TOPIC)

    def version(self, table: str, number: int) -> str:
        return os.path.join(self.folder, table, f"version={number}")

    def last(self) -> int:
        """The number of the last finished replay; 0 is the job itself."""
        try:
            return self.spark.read.parquet(os.path.join(self.folder, "ledger")).agg(F.max("replay")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def quarantine(self) -> DataFrame:
        """``partition, offset, timestamp, raw_value, reason`` of the records set aside and not repaired."""
        return self.spark.read.parquet(self.version("quarantine", self.last()))

    def counts(self) -> DataFrame:
        """``item`` and ``count`` as published; what an unfinished replay wrote does not count."""
        records = read_topic(self.spark, self.topic).where(F.col("batch_id") <= self.last())
        return decode_count_records(compact(records, ["key"], ["batch_id"]))

    def replayed(self) -> DataFrame:
        """``item`` and ``replayed``, the repaired deliveries among its count."""
        done = self.last()
        if not done:
            return self.spark.createDataFrame([], "item string, replayed long")
        versions = self.spark.read.parquet(os.path.join(self.folder, "replayed")).where(F.col("version") <= done)
        return versions.groupBy("item").agg(F.sum("count").alias("replayed"))


def start(spark: SparkSession, root: str, folder: str) -> Store:
    """Run the delivery job below ``folder``: publish its counts and set bad records aside."""
    store = Store(spark, folder)
    deliveries, bad = split_bookings(spark, root, folder, ["deliveryId"])
    bad.write.mode("overwrite").parquet(store.version("quarantine", 0))
    publish(count_records(count_items(join_as_of(deliveries, ref_changes(spark, root)))), store.topic, 0)
    return store


def repaired(fixes: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Quarantined records with the ``deliveryId`` of their newest correction that decodes.

    Of several the one with the latest timestamp counts, then the higher offset, then
    the higher partition.  Records without such a correction are left out.
    """
    named = fixes.where(F.col("source_partition").isNotNull() & F.col("source_offset").isNotNull())
    good = decode_payloads(named).where(~F.col("d.corrupt"))
    newest = F.max(F.struct("timestamp", "offset", "partition", "d.deliveryId")).alias("fix")
    by_record = good.groupBy(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")).agg(newest)
    return quarantine.select("partition", "offset", "timestamp").join(by_record, ["partition", "offset"]).select(
        "partition", "offset", "timestamp", F.col("fix.deliveryId").alias("deliveryId")
    )


def replay(store: Store, fixes: DataFrame, changes: DataFrame) -> bool:
    """Take corrected records out of the quarantine and add them to the counts, once; returns whether there were any.

    A repaired delivery keeps its own place and time and is matched to the item its id
    held then.  Only counts that change are published.
    """
    number = store.last() + 1
    quarantine, counts = store.quarantine(), store.counts()
    path = store.version("repaired", number)
    repaired(fixes, quarantine).write.mode("overwrite").parquet(path)
    found = store.spark.read.parquet(path)
    if found.isEmpty():
        return False
    added_path = store.version("replayed", number)
    count_items(join_as_of(found, changes)).write.mode("overwrite").parquet(added_path)
    added = store.spark.read.parquet(added_path)
    quarantine.join(found, ["partition", "offset"], "left_anti").write.mode("overwrite").parquet(store.version("quarantine", number))
    total = (F.coalesce(counts["count"], F.lit(0)) + added["count"]).alias("count")
    publish(count_records(added.join(counts, "item", "left").select("item", total)), store.topic, number)
    store.spark.createDataFrame([(number,)], "replay int").write.mode("append").parquet(os.path.join(store.folder, "ledger"))
    return True


def quarantine_replay(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the delivery job, then replay its corrected records until none is left to repair.

    Returns the published ``count`` of every item and how many of it were ``replayed``.
    """
    store = start(spark, root, folder or run_dir(spark, "quarantine_replay"))
    fixes = spark.read.schema(FIX_ENVELOPE).parquet(landing_path(root, "booking_fix_feed"))
    while replay(store, fixes, ref_changes(spark, root)):
        pass
    return store.counts().join(store.replayed(), "item", "left").select("item", "count", F.coalesce("replayed", F.lit(0)).alias("replayed"))
