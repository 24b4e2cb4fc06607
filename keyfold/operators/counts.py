"""Counting records per key, and the change stream of running counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.prefix import prefix_max

HOUR_US = 3_600_000_000


def count_by(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    """Records per key value, null keys dropped (partial aggregation first)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.where(k.isNotNull()).groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias("count"))


def running_counts(df: DataFrame, key: str, *, tiebreak: list[str], bucket_width_us: int = HOUR_US) -> DataFrame:
    """One row per record with the running count of its key after it.

    Records are ordered by ``(timestamp, *tiebreak)``.  The count is a running
    sum split into time buckets, so a key with a large share of the rows is
    spread over many tasks.
    """
    base = df.withColumn("_t", F.unix_micros("timestamp")).withColumn("_one", F.lit(1).cast("long"))
    out = prefix_max(base, [key], "_t", "_one", "count", bucket_width=bucket_width_us, tiebreak=tiebreak, how="sum")
    return out.drop("_t", "_one")
