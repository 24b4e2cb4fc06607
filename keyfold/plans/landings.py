"""Jobs over all landings at once: re-landed copies, offsets consumed, late records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.prefix import prefix_max
from keyfold.session import run_dir
from keyfold.sources.landing import RECORD_ID, landing_path, read_landing, unique_records

LANDINGS = ["booking_feed", "item_ref_feed", "click_feed", "legacy_changelog"]

# Offsets per bucket when a running maximum walks one topic partition.
OFFSET_BUCKET = 1 << 16


def dedup_envelope(spark: SparkSession, root: str, out_dir: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Write each landing with re-landed copies removed; report rows, records and removed.

    Copies share ``(topic, partition, offset)``; producer retries have their
    own offsets and stay.  Counts come from the input and from the written
    output, so the report also checks the write.
    """
    out_dir = out_dir or run_dir(spark, "dedup_envelope")
    parts = []
    for name in names or LANDINGS:
        raw = read_landing(spark, landing_path(root, name))
        path = os.path.join(out_dir, f"{name}.parquet")
        unique_records(raw).write.mode("overwrite").parquet(path)
        rows = raw.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
        records = read_landing(spark, path).groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
        parts.append(
            rows.join(records, "topic", "full_outer").select(
                F.lit(name).alias("table_name"),
                "topic",
                F.coalesce("rows", F.lit(0)).alias("rows"),
                F.coalesce("records", F.lit(0)).alias("records"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("removed", F.col("rows") - F.col("records"))


def _envelopes(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    out = None
    for name in names:
        df = read_landing(spark, landing_path(root, name)).select("topic", "partition", "offset", "timestamp")
        out = df if out is None else out.unionByName(df)
    return out


def source_offsets(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Per topic partition: offset range, records, the next offset and time range."""
    env = unique_records(_envelopes(spark, root, names or LANDINGS), "timestamp")
    return env.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def late_arrivals(spark: SparkSession, root: str, names: list[str] | None = None, bucket_offsets: int = OFFSET_BUCKET) -> DataFrame:
    """Records whose timestamp is below the highest timestamp of a lower offset.

    A topic partition is one ordered sequence, so a plain window would give
    the whole partition to one task; :func:`prefix_max` splits it into offset
    buckets.  Copies of a record sort next to each other and are dropped.
    """
    env = _envelopes(spark, root, names or ["booking_feed", "item_ref_feed"]).withColumn("_ts", F.unix_micros("timestamp"))
    high = prefix_max(
        env,
        ["topic", "partition"],
        "offset",
        "_ts",
        "_high",
        bucket_width=bucket_offsets,
        peers=False,
        tiebreak=["_ts"],
        drop_repeats=["offset"],
    )
    late = high.where(F.col("_ts") < F.col("_high"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.timestamp_micros("_high").alias("high_ts"),
        (F.col("_high") - F.col("_ts")).alias("lateness_us"),
    )


__all__ = ["RECORD_ID", "dedup_envelope", "late_arrivals", "source_offsets"]
