"""Topic folders: a file-based keyed sink and its compacted read-back.

A topic folder holds keyed records in publish batches, one sub-folder per
batch id (``batch_id=<n>``).  Writing a batch replaces that batch's folder, so
replaying a batch after a failure is idempotent.  Reading the folder back as a
table keeps, per key, the record of the highest batch id (then the highest
position within the batch), which is what log compaction keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(topic_dir: str, batch_id: int) -> str:
    return os.path.join(topic_dir, f"batch_id={int(batch_id)}")


def publish(records: DataFrame, topic_dir: str, batch_id: int) -> None:
    """Write one publish batch of ``key, value[, partition, ...]`` records.

    The batch's folder is overwritten as a whole, so writing the same batch id
    twice leaves one copy.
    """
    records.write.mode("overwrite").parquet(batch_path(topic_dir, batch_id))


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """All published records, with their ``batch_id``."""
    return spark.read.option("basePath", topic_dir).parquet(topic_dir)


def compact(records: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Last record per key by ``order_cols``; keys whose last value is null vanish."""
    value_cols = [c for c in records.columns if c not in key_cols]
    last = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in value_cols if c not in order_cols]))
    out = records.groupBy(*key_cols).agg(last.alias("_last"))
    keep = [F.col(f"_last.{c}").alias(c) if c in order_cols else F.col(f"_last._v_{c}").alias(c) for c in value_cols]
    res = out.select(*key_cols, *keep)
    if "value" in res.columns:
        res = res.where(F.col("value").isNotNull())
    return res


def read_compacted(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The topic folder as a table: the last ``value`` per ``key``."""
    recs = read_topic(spark, topic_dir)
    order = ["batch_id"] + (["seq"] if "seq" in recs.columns else [])
    return compact(recs.select("key", "value", *order), ["key"], order).select("key", "value")
