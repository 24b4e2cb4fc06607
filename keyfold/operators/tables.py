"""Changelog topics as tables, and joins of events to them.

A changelog holds ``key -> value`` changes; a null value deletes the key.
For every key the change with the highest offset wins, whatever its
timestamp.  At an instant ``t`` the table holds, per key, the highest-offset
change among those with a timestamp at or before ``t``.  Events join the table
as it stood at their own timestamp (an as-of join); a change at the same
instant as an event counts as before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import utf8_text
from keyfold.operators.prefix import prefix_max
from keyfold.session import stored

HOUR_US = 3_600_000_000


def micros(ts: dt.datetime) -> int:
    """Microseconds since the epoch of an aware (or UTC-naive) datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(ts: dt.datetime):
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(micros(ts)))


def changelog(df: DataFrame) -> DataFrame:
    """Key/value changes of a changelog landing, decoded as UTF-8 text.

    Returns ``delivery_id, item, partition, offset, timestamp``; ``item`` is
    null for a delete.  Null keys and landed-twice copies are kept here; the
    table operators drop null keys and are indifferent to copies.
    """
    return df.select(
        utf8_text("key").alias("delivery_id"),
        utf8_text("value").alias("item"),
        "partition",
        "offset",
        "timestamp",
    )


def _latest(changes: DataFrame) -> DataFrame:
    win = F.max(F.struct("offset", "partition", "item", "timestamp")).alias("w")
    latest = changes.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(win)
    return latest.where(F.col("w.item").isNotNull()).select(
        "delivery_id", F.col("w.item").alias("item"), F.col("w.offset").alias("offset"), F.col("w.timestamp").alias("timestamp")
    )


def latest_by_key(changes: DataFrame) -> DataFrame:
    """The current table: per key the highest-offset change, deletes applied.

    One partial and one final aggregate; copies of a record cannot change a
    maximum, so no de-duplication shuffle is needed.
    """
    return _latest(changes)


def table_as_of(changes: DataFrame, at: dt.datetime) -> DataFrame:
    """The table as it stood at instant ``at`` (the filter reaches the scan)."""
    return _latest(changes.where(F.col("timestamp") <= instant(at)))


def validity_intervals(changes: DataFrame, *, bucket_width_us: int = HOUR_US) -> DataFrame:
    """The table's history as intervals: key, item, offset, valid_from, valid_to.

    A change is in force from its timestamp while it is the highest-offset
    change at or before the instant; it ends when another change becomes the
    winner (null when none does).  Changes that never win give no row, and a
    winning delete gives no row but closes the interval before it.  The winners
    are written to the shared folder, since finding successors reads them twice.
    """
    ch = (
        changes.where(F.col("delivery_id").isNotNull())
        .select("delivery_id", "item", "partition", "offset", "timestamp")
        .dropDuplicates(["partition", "offset"])
        .withColumn("_t", F.unix_micros("timestamp"))
        .withColumn("_rank", F.struct("offset", "partition"))
    )
    ranked = prefix_max(ch, ["delivery_id"], "_t", "_rank", "_best", bucket_width=bucket_width_us, peers=True)
    winners = stored(ranked.where(F.col("_best") == F.col("_rank")).drop("_best", "_rank"), "winning_changes")
    # The next winner's timestamp: a running maximum of -t over strictly later rows.
    rev = winners.withColumn("_rt", -F.col("_t")).withColumn("_neg", F.col("_rt"))
    nxt = prefix_max(rev, ["delivery_id"], "_rt", "_neg", "_next", bucket_width=bucket_width_us, peers=False)
    return nxt.where(F.col("item").isNotNull()).select(
        "delivery_id",
        "item",
        "offset",
        F.col("timestamp").alias("valid_from"),
        F.timestamp_micros(-F.col("_next")).alias("valid_to"),
    )


def lookup_as_of(
    events: DataFrame,
    changes: DataFrame,
    *,
    key: str = "deliveryId",
    bucket_width_us: int = HOUR_US,
) -> DataFrame:
    """Attach to every event the change its key held at the event's timestamp.

    ``events`` needs ``key, timestamp, partition, offset`` and may carry any
    other columns; events with a null key are left out, as are landed-twice
    copies (same partition and offset).  Adds ``ref`` = struct(offset,
    partition, item, timestamp) of the winning change, null when the key had
    no change yet; a winning delete has a null ``ref.item``.

    Both sides are unioned and ordered by ``2*t + side`` so that a change at
    the event's instant sorts first; the hot-key-safe running maximum of
    :func:`prefix_max` then picks the highest offset seen so far.  A
    ``rank`` column on ``changes`` replaces ``(offset, partition)`` as the
    order that decides which change wins.
    """
    ev = events.where(F.col(key).isNotNull())
    ev_cols = [c for c in ev.columns]
    left = ev.select(
        *[F.col(c) for c in ev_cols],
        F.col(key).alias("_k"),
        (F.unix_micros("timestamp") * 2 + 1).alias("_o"),
        F.lit(1).alias("_side"),
    )
    rank = F.col("rank") if "rank" in changes.columns else F.struct("offset", "partition")
    right = changes.where(F.col("delivery_id").isNotNull()).select(
        F.col("delivery_id").alias("_k"),
        (F.unix_micros("timestamp") * 2).alias("_o"),
        F.struct(rank.alias("rank"), "offset", "partition", "item", "timestamp").alias("_ch"),
        F.lit(0).alias("_side"),
        F.col("partition").alias("_cp"),
        F.col("offset").alias("_co"),
    )
    left = left.withColumn("_cp", F.col("partition")).withColumn("_co", F.col("offset"))
    left = left.withColumn("_ch", F.lit(None).cast(right.schema["_ch"].dataType))
    both = left.unionByName(right, allowMissingColumns=True)
    out = prefix_max(
        both,
        ["_k"],
        "_o",
        "_ch",
        "ref",
        bucket_width=2 * bucket_width_us,
        tiebreak=["_cp", "_co"],
        drop_repeats=["_o", "_cp", "_co"],
        targets=F.col("_side") == 1,
    )
    ref = F.struct(*[F.col(f"ref.{c}").alias(c) for c in ("offset", "partition", "item", "timestamp")])
    return out.where(F.col("_side") == 1).select(*ev_cols, F.when(F.col("ref").isNotNull(), ref).alias("ref"))


def join_as_of(events: DataFrame, changes: DataFrame, **kw) -> DataFrame:
    """Inner as-of join: events whose key held a live item at their timestamp.

    Adds ``item`` and ``ref_offset``; events with no change yet, or whose
    winning change is a delete, are dropped.
    """
    looked = lookup_as_of(events, changes, **kw)
    return looked.where(F.col("ref.item").isNotNull()).withColumn("item", F.col("ref.item")).withColumn(
        "ref_offset", F.col("ref.offset")
    ).drop("ref")


def next_item(events: DataFrame, intervals: DataFrame, *, key: str = "deliveryId", bucket_width_us: int = HOUR_US) -> DataFrame:
    """Attach to every event the first item its key holds after the event's timestamp.

    ``intervals`` are those of :func:`validity_intervals`.  Adds ``next`` =
    struct(valid_from, item), null when the key gets no item any more.  Events
    need ``key`` (not null) and ``timestamp``.

    It is a search forward in time: with both sides in descending order of time, the
    hot-key-safe running maximum of :func:`prefix_max` finds the latest of the
    negated starts passed so far.
    """
    backwards = lambda ts: -F.unix_micros(ts)
    starts = intervals.select(
        F.col("delivery_id").alias("_k"),
        backwards("valid_from").alias("_o"),
        F.struct(backwards("valid_from").alias("o"), F.col("valid_from"), F.col("item")).alias("_start"),
        F.lit(False).alias("_event"),
    )
    waiting = events.select(F.struct("*").alias("_row"), F.col(key).alias("_k"), backwards("timestamp").alias("_o"), F.lit(True).alias("_event"))
    both = waiting.unionByName(starts, allowMissingColumns=True)
    found = prefix_max(both, ["_k"], "_o", "_start", "_next", bucket_width=bucket_width_us, peers=False, targets=F.col("_event"))
    after = F.when(F.col("_next").isNotNull(), F.struct("_next.valid_from", "_next.item")).alias("next")
    return found.where("_event").select("_row.*", after)


def join_snapshot(events: DataFrame, table: DataFrame, *, key: str = "deliveryId") -> DataFrame:
    """Inner equi-join of events to a table's final snapshot; time plays no part.

    The planner picks the strategy; with adaptive execution a small table is
    broadcast only when its measured size is under the broadcast threshold.
    """
    t = table.select(F.col("delivery_id").alias("_k"), F.col("item").alias("_item"))
    ev = events.drop("item") if "item" in events.columns else events
    return ev.join(t, ev[key] == t["_k"], "inner").drop("_k").withColumnRenamed("_item", "item")
