"""Packing of tokenised documents into training sequences by harmonic classes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.arrays import blocks
from keyfold.llm.tokens import shared_tokenizer, tokenizer_json
from keyfold.session import ship_package

#: Pieces shorter than this share of a sequence are not given a class of their own.
CLASSES = 16

PIECE_SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Consecutive ids of a document, from its id ``start`` on."""

    doc: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(ids=self.ids[at:], start=self.start + at)


class Packer:
    """Fills sequences of ``capacity`` tokens; each worker has one and needs no other.

    A piece of class k is the k-th part of a sequence, and k of them fill it.  A
    document gives its longest such part again and again.  What is left when
    it is shorter than the last class goes to the sequence of small pieces, one
    after another.  At the end the pieces of unfinished classes follow there,
    and the last sequence is cut into sequences whose lengths are powers of two.
    """

    def __init__(self, capacity: int, classes: int, first_id: int):
        self.capacity, self.classes, self.next_id = capacity, classes, first_id
        self.open: dict[int, list[Piece]] = {k: [] for k in range(1, classes + 1)}
        self.small: list[Piece] = []
        self.small_size = 0

    def _sequence(self, pieces: list[Piece]) -> list[tuple]:
        rows, offset = [], 0
        for p in pieces:
            rows.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, self.next_id, offset))
            offset += len(p.ids)
        self.next_id += 1
        return rows

    def _pour(self, piece: Piece) -> list[tuple]:
        rows = []
        while len(piece.ids):
            part, piece = piece.cut(self.capacity - self.small_size)
            self.small.append(part)
            self.small_size += len(part.ids)
            if self.small_size == self.capacity:
                rows += self._sequence(self.small)
                self.small, self.small_size = [], 0
        return rows

    def add(self, piece: Piece) -> list[tuple]:
        """Place a document; returns the rows of the sequences it completes."""
        rows = []
        while len(piece.ids) * self.classes >= self.capacity:
            k = -(-self.capacity // len(piece.ids))
            filled = self.open[k]
            at = len(filled)
            part, piece = piece.cut((at + 1) * self.capacity // k - at * self.capacity // k)
            # Unfinished classes outlive the batch, so they hold copies.
            filled.append(part if k == 1 else part._replace(ids=part.ids.copy()))
            if len(filled) == k:
                rows += self._sequence(filled)
                filled.clear()
        return rows + self._pour(piece._replace(ids=piece.ids.copy()))

    def finish(self) -> list[tuple]:
        """The rows of all sequences not yet complete."""
        rows = [row for filled in self.open.values() for piece in filled for row in self._pour(piece)]
        rest, left = self.small[::-1], self.small_size
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            filled = []
            while size:
                part, more = rest.pop().cut(size)
                filled.append(part)
                size -= len(part.ids)
                if len(more.ids):
                    rest.append(more)
            rows += self._sequence(filled)
        return rows


def packed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = 4096,
    end_id: int = 2,
    classes: int = CLASSES,
    tokenizer: str | None = None,
) -> DataFrame:
    """The documents' token ids, each followed by ``end_id``, cut into sequences of ``capacity``.

    One row for each piece of a document: its ``id``, the number of ids before it
    (``start``), its ``length`` and ``ids`` (little-endian 32-bit integers), the
    document's ``doc_tokens``, and its ``sequence_id`` and ``offset`` there.  All
    sequences are full but the last few of each task, whose lengths are powers
    of two; so none needs padding where such lengths are allowed.  Every task
    packs what it reads, without a shuffle, and holds one open sequence for each
    class.  Null and empty texts are one piece with the end alone; rows that
    repeat an id, or have none, are documents of their own.  ``tokenizer`` is
    the path of a tokenizer file (see :mod:`keyfold.llm.tokens`).
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    names = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_tokenizer(shared.value)
        packer = Packer(capacity, classes, TaskContext.get().partitionId() << 33)
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for block in blocks(batch.column(1), 1 << 22):
                ids, at = words.encode(block)
                ends = at[1:] + np.arange(1, len(at))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                rows = []
                for doc, a, b in zip(docs[block.first :], np.r_[0, ends[:-1]].tolist(), ends.tolist()):
                    rows += packer.add(Piece(doc, 0, ids[a:b], b - a))
                if rows:
                    yield table(rows)
        if rows := packer.finish():
            yield table(rows)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where each part of every document of the corpus lies in the training sequences."""
    pieces = packed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
