"""Hash bitmaps and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import stored


def bitmap(keys: DataFrame, key: str, bits: int = 27) -> np.ndarray:
    """A bitmap of ``2**bits`` bits with the low bits of every key set.

    Its size is fixed (16 MB for 27 bits) however many keys there are, so it can
    be sent to every task.  It answers "surely absent" or "maybe present":
    whoever uses it must still join on the key.
    """
    slot = F.col(key).bitwiseAND((1 << bits) - 1)
    cells = keys.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({key} & 63 as int))")).alias("bits"))
    found = cells.toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def in_bitmap(bitmap_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be among those of the bitmap."""
    cell = (keys >> np.uint64(6)) & np.uint64(len(bitmap_) - 1)
    return (bitmap_[cell] >> (keys & np.uint64(63))) & np.uint64(1) != 0


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of links.

    ``links`` has the long columns ``a`` and ``b``.  Rounds of large-star and
    small-star steps hang every node on the smallest one near it until nothing
    changes.  Each step is an aggregate and a join, so a node with very many
    links is spread over tasks; no component is ever gathered in one place.
    """

    def shape(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = shape(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(hung.unionByName(low.withColumnRenamed("m", "v")).distinct(), "links")
        after = shape(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
