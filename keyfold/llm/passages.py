"""Passages that documents share, found by the runs of words that occur in several of them.

A shared passage is made of runs of exactly the wanted length that another
document has too, so finding every such run finds every passage whole.  Each run
has a key, the smallest hash among its shorter runs; equal runs have equal keys.
Runs whose key occurs only once can't be shared and are left out early, which
spares most of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.arrays import SPACES, Block, blocks, span_hashes, window_hashes, words
from keyfold.llm.tables import bitmap, in_bitmap
from keyfold.session import ship_package, stored

_INSIDE = ~np.isin(np.arange(256), list(SPACES))

#: Sorted runs that are compared at once.
_CHUNK = 1 << 18

#: Stands for a missing id while runs are sorted, so that it comes last.
_NO_ID = (1 << 63) - 1


def _lowest(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of ``reach`` values from each on."""
    n, width = len(values) - reach + 1, 1
    while 2 * width <= reach:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:n], values[reach - width :][:n])


def runs(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word in it, key and hash of every ``size`` words in a row."""
    found = words(block, _INSIDE[block.data])
    if len(found.starts) < size:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = span_hashes(block.data, found.starts, found.ends)
    short = max(1, size // 3)
    parts, _ = window_hashes(hashes, found.first, short)
    whole, fits = window_hashes(hashes, found.first, size)
    at = np.flatnonzero(fits)
    text = np.searchsorted(found.first, at, "right") - 1
    return text, at - found.first[text], _lowest(parts[: len(parts) - short + 1], size - short + 1)[at], whole[at]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of the batches, in chunks of about ``_CHUNK`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _CHUNK:
            yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]
            held = []
    if sum(map(len, held)):
        yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that several documents have, each with the first other document.

    The rows are sorted by key, hash, id and text.  Equal runs at either end of a chunk may
    go on in the next one: they are returned with key and hash too, and for them the
    other document is that of this chunk, if there is one.
    """
    for key, hash_, id_, text, at in _chunks(batches):
        new = np.r_[True, (key[1:] != key[:-1]) | (hash_[1:] != hash_[:-1])]
        group, begin = np.cumsum(new) - 1, np.flatnonzero(new)
        differs = (id_ != id_[begin][group]) | (text != text[begin][group])
        later = np.flatnonzero(differs)
        several, where = np.unique(group[later], return_index=True)
        second, shared = np.zeros(len(begin), np.int64), np.zeros(len(begin), bool)
        second[several], shared[several] = later[where], True
        open_ = (group == 0) | (group == group[-1])
        keep = shared[group] | open_
        other, closed, alone = np.where(differs, begin[group], second[group])[keep], ~open_[keep], ~shared[group][keep]
        columns = [pa.array(x[keep]) for x in (id_, text, at)]
        columns += [pa.array(x[other], mask=alone) for x in (id_, text)] + [pa.array(x[keep], mask=closed) for x in (key, hash_)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text", "at", "other_id", "other_text", "key", "hash"])


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``id``, ``start_word``, ``end_word``, ``n_words`` and ``other_id`` of every passage found in another document too.

    Words are separated by ASCII spaces.  Every ``min_words`` words in a row that
    another document has too belong to a passage, however many documents share
    them; overlapping ones are joined, and ``other_id`` is the smallest id of the
    other documents that have any of them.  Equal words are told by two 64-bit
    hashes.  Null, empty and short texts share nothing, and a passage that only its
    own document repeats is left out.  Different texts of one id are documents of
    their own, as are those without an id (``other_id`` is null if no other document
    has one); rows that repeat both id and text count as one document.

    Runs are sorted by range, with id and place as the last columns: one passage
    in a third of all documents spreads over many tasks.
    """
    ship_package(docs.sparkSession)
    text_ = F.col(text_col).cast("string")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.hash(text_).alias("text_hash"), text_.alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                text, _, key, _ = runs(block, min_words)
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64))], ["key"])

    repeated = texts.select("text").mapInArrow(keys, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap(repeated, "key"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in blocks(batch.column(2)):
                text, at, key, hash_ = runs(block, min_words)
                hit = in_bitmap(wanted.value, key)
                row = block.first + text[hit]
                columns = [key[hit].view(np.int64), hash_[hit].view(np.int64), ids[row], hashes[row], at[hit].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "hash", "id", "text", "at"])

    order = ["key", "hash", "id", "text", "at"]
    found = stored(texts.mapInArrow(candidates, "key long, hash long, id long, text int, at int"), "runs")
    ordered = found.repartitionByRange(*order).sortWithinPartitions(*order)
    compared = stored(ordered.mapInArrow(_compared, "id long, text int, at int, other_id long, other_text int, key long, hash long"), "matches")

    # The first two documents of every run that may go on in another chunk, from the first two in each chunk.
    unsure = compared.where("key is not null").withColumn("doc", F.struct("id", "text"))
    unsure = unsure.withColumn("other", F.when(F.col("other_id").isNotNull(), F.struct(F.col("other_id").alias("id"), F.col("other_text").alias("text"))))
    ends = unsure.groupBy("key", "hash", F.least("doc", "other").alias("low")).agg(F.min(F.greatest("doc", "other")).alias("next"))
    lowest = ends.select("key", "hash", F.explode(F.array("low", "next")).alias("low")).groupBy("key", "hash").agg(F.array_sort(F.collect_set("low")).alias("docs"))
    lowest = lowest.select(F.col("key").alias("run"), F.col("hash").alias("run_hash"), F.expr("docs[0]").alias("first"), F.expr("get(docs, 1)").alias("second"))
    # Stored, its size is known when the join is planned.  Rows that are settled get keys of their own, which match nothing.
    run = (F.coalesce("key", F.xxhash64("id", "at")) == F.col("run")) & (F.coalesce("hash", "id") == F.col("run_hash"))
    other = F.expr("case when key is null then other_id when struct(id, text) = first then second.id else first.id end").alias("other_id")
    shared = compared.join(stored(lowest, "ends"), run, "left").select("id", "text", "at", other).where("other_id is not null")

    earlier = Window.partitionBy("id", "text").orderBy("at")
    new = F.coalesce(F.col("at") - F.lag("at").over(earlier) > min_words, F.lit(True))
    joined = shared.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(earlier))
    passages = joined.groupBy("id", "text", "passage").agg(F.min("at").alias("start"), (F.max("at") + min_words).alias("end"), F.min("other_id").alias("other_id"))
    known = lambda name: F.nullif(F.col(name), F.lit(_NO_ID)).alias(name)
    return passages.select(known("id"), F.expr("cast(start as long) as start_word"), F.expr("cast(end as long) as end_word"), F.expr("cast(end - start as long) as n_words"), known("other_id"))


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents of the corpus share."""
    return shared_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
