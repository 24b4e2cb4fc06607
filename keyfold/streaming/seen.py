"""Which log records a job has read, as ranges of offsets instead of one entry for each record."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from keyfold.streaming.packed import PACKED, pack, to_bytes, to_table, unpack

#: Offsets of a topic partition that share one entry.  It bounds an entry's size and lets a busy partition use many tasks.
BLOCK = 1 << 18

SEEN_STATE = "ranges binary"


def add_offsets(ranges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the rising ``offsets`` are new to ``ranges``, and the ranges with them.

    Ranges are the start and the end (exclusive) of each run of offsets, in order.
    """
    new = np.searchsorted(ranges, offsets, "right") % 2 == 0
    starts = np.sort(np.r_[ranges[::2], offsets[new]])
    ends = np.sort(np.r_[ranges[1::2], offsets[new] + 1])
    apart = starts[1:] != ends[:-1]
    return new, np.stack([starts[np.r_[True, apart]], ends[np.r_[apart, True]]], 1).ravel() if len(starts) else ranges


class SeenRecords(StatefulProcessor):
    """Per block of offsets: pass on the records that come for the first time.  Rows are packed."""

    def __init__(self, store_name: str):
        self.store_name = store_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState(self.store_name, SEEN_STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        table = to_table(row["rows"] for row in rows)
        ranges = np.frombuffer((self.seen.get() or (b"",))[0], "<u4").astype(np.int64)
        offsets, places = np.unique(table["offset"].to_numpy() - key[2] * BLOCK, return_index=True)
        new, merged = add_offsets(ranges, offsets)
        if new.any():
            self.seen.update((merged.astype("<u4").tobytes(),))
            yield PACKED(to_bytes(table.take(places[new])))

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.seen.update((bytes(initialState["ranges"]),))

    def close(self) -> None:
        pass


def unseen(records: DataFrame, store: str, initial: DataFrame | None = None) -> DataFrame:
    """Each record of a stream once, by ``topic``, ``partition`` and ``offset``, also when it lands again later.

    A feed without gaps needs one range for each block of offsets, whatever its length.
    ``initial`` (topic, partition, block, ranges) holds what an earlier job has read.
    """
    keys = ["topic", "partition", "block"]
    seeds = {} if initial is None else {"initialState": initial.groupBy(*keys)}
    placed = records.withColumn("block", F.floor(F.col("offset") / BLOCK).cast("long"))
    new = pack(placed, keys).groupBy(*keys).transformWithState(
        SeenRecords(store), outputStructType="rows binary", outputMode="Append", timeMode="None", **seeds
    )
    return unpack(new, placed.schema).drop("block")
