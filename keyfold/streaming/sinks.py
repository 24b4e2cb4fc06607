"""Keyed sinks for streaming updates, idempotent per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from keyfold.sources.topics import publish


def keyed_sink(topic_dir: str, to_records: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each micro-batch to a topic folder.

    A micro-batch replayed after a failure between write and commit has the
    same id and the same rows; its folder is overwritten, so nothing is
    published twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(to_records(batch), topic_dir, batch_id)

    return write
