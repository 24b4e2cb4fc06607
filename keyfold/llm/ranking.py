"""List ranking: running sums along linked lists whose items lie anywhere in a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import stored

#: Items from which on the rest of the lists is summed in one step.
FEW = 1 << 16


def _few(items: DataFrame, values: list[str]) -> DataFrame:
    """The sums of a few items, by doubling the distance of every link until all reach a beginning."""
    table = items.select("id", "prev", *values).toArrow().sort_by("id")
    ids = table["id"].to_numpy()
    prev = table["prev"]
    # One more place stands for what comes before the beginning of a list.
    link = np.where(prev.is_null().to_numpy(), len(ids), np.searchsorted(ids, prev.fill_null(0).to_numpy()))
    link = np.r_[link, len(ids)]
    sums = [np.r_[table[v].to_numpy(), 0] for v in values]
    while (link < len(ids)).any():
        sums = [s + s[link] for s in sums]
        link = link[link]
    columns = [pa.array(ids, pa.int64()), *(pa.array(s[:-1], pa.int64()) for s in sums)]
    return items.sparkSession.createDataFrame(pa.table(columns, ["id", *values]))


def running_sums(items: DataFrame, values: list[str], few: int = FEW) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the item and all before it in its list.

    ``items`` has the longs ``id``, ``prev`` (the item before it, null at the
    beginning) and ``values``; every item comes before one other at most.

    Each round draws a coin for every item and takes those out that drew heads
    and whose follower drew tails; the follower adds their values to its own and is
    linked to the item before them.  About a quarter goes in each round.  Once
    ``few`` items are left these are summed, and the others come back in
    reverse order, each with the sum of the item it was linked to.
    """
    current = stored(items.select("id", "prev", *values), "list")
    taken: list[DataFrame] = []
    while current.count() > few:
        tossed = current.withColumn("heads", F.pmod(F.xxhash64("id", F.lit(len(taken))), F.lit(2)) == 1)
        item = F.struct("id", "prev", *values, "heads")
        follows = ~F.col("heads") & F.col("prev").isNotNull()
        met = (
            tossed.select(F.col("id").alias("place"), item.alias("own"), F.lit(None).cast(tossed.select(item).schema[0].dataType).alias("next"))
            .unionByName(tossed.where(follows).select(F.col("prev").alias("place"), F.lit(None).alias("own"), item.alias("next")))
            .groupBy("place")
            .agg(F.max("own").alias("own"), F.max("next").alias("next"))
        )
        out = F.col("own.heads") & F.col("next").isNotNull()
        kept = lambda name, gone: F.struct(F.col(f"{name}.id"), F.col(f"{name}.prev"), *(F.col(f"{name}.{v}") for v in values), gone.alias("gone"))
        joined = F.struct(F.col("next.id"), F.col("own.prev"), *((F.col(f"next.{v}") + F.col(f"own.{v}")).alias(v) for v in values), F.lit(False).alias("gone"))
        # An item that follows another is put out where that one is.
        own = F.when(F.col("own.heads") | F.col("own.prev").isNull(), kept("own", out))
        follower = F.when(F.col("next").isNotNull(), F.when(out, joined).otherwise(kept("next", F.lit(False))))
        round_ = stored(met.select(F.explode(F.array_compact(F.array(own, follower))).alias("i")).select("i.*"), "list")
        taken.append(round_.where("gone").drop("gone"))
        current = round_.where("not gone").drop("gone")

    sums = _few(current, values)
    for round_ in reversed(taken):
        before = sums.select(F.col("id").alias("prev"), *(F.col(v).alias(f"before_{v}") for v in values))
        added = [(F.col(v) + F.coalesce(f"before_{v}", F.lit(0))).alias(v) for v in values]
        sums = sums.unionByName(stored(round_.join(before, "prev", "left").select("id", *added), "sums"))
    return sums
