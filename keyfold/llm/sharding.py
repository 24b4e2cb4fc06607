"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.session import stored

#: The ring is cut into this many cells; a row's key decides its cell.
CELLS = 1 << 14

#: Rows of a cell are ranked in this many parts, so that no task holds all rows of a frequent key.
PARTS = 16


def _ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Virtual nodes in clockwise order, as (cell, shard)."""
    points = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            point = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big")
            points.append((point, shard))
    return [(point * CELLS >> 64, shard) for point, shard in sorted(points)]


def place(counts: dict[int, int], shards: int, virtual_nodes: int = 128, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first row, row after the last, shard, first slot).

    A cell belongs to the next virtual node clockwise.  Its shard takes rows until
    it is full; the others go on clockwise to the next node of a shard with room.
    A shard holds ``1 + slack`` times its even share; without slack all shards
    fill up, so their row counts are at most one apart.
    """
    ring = _ring(shards, virtual_nodes)
    rows = sum(counts.values())
    room = [int((1 + slack) * rows) // shards + (s < int((1 + slack) * rows) % shards) for s in range(shards)]
    used, out, over = [0] * shards, [], []

    def put(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            out.append((cell, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    node = 0
    for cell in sorted(counts):
        while node < len(ring) and ring[node][0] < cell:
            node += 1
        first = put(cell, 0, counts[cell], ring[node % len(ring)][1])
        if first < counts[cell]:
            over.append((cell, first, node % len(ring)))

    after = [(i + 1) % len(ring) for i in range(len(ring))]  # skips nodes of full shards, once found
    for cell, first, node in over:
        while first < counts[cell]:
            passed = []
            while used[ring[node][1]] >= room[ring[node][1]]:
                passed.append(node)
                node = after[node]
            for i in passed:
                after[i] = node
            first = put(cell, first, counts[cell], ring[node][1])
    return out


def sharded(df: DataFrame, keys: list[str], shards: int = 16, virtual_nodes: int = 128, slack: float = 0.0) -> DataFrame:
    """The rows of ``df`` with their ``shard`` and their ``slot`` in it, gapless from 0.

    A first pass counts rows by cell of the ring and part of the cell; from the
    cells' counts (at most :data:`CELLS`) :func:`place` fixes which ranks of a
    cell go to which shard.  The second pass ranks rows within their part, after
    those of earlier parts.  Rows with equal or null keys share a cell and are
    interchangeable; their other columns, which must not hold maps, deal them to its
    parts.  Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    """
    cell = F.shiftrightunsigned(F.xxhash64(*keys), 50).cast("int").alias("cell")
    part = F.pmod(F.xxhash64(F.lit(1), *(F.col(f"`{c}`") for c in df.columns)), F.lit(PARTS)).cast("int").alias("part")
    sizes = stored(df.select(cell, part).groupBy("cell", "part").agg(F.count("*").alias("n")), "cells")
    counts = {r["cell"]: r["n"] for r in sizes.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("cell", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    places = df.sparkSession.createDataFrame(place(counts, shards, virtual_nodes, slack), "cell int, first long, end long, shard int, first_slot long")
    row = df.select(F.struct("*").alias("row"), cell, part, F.xxhash64(*keys).alias("point"))
    rank = F.row_number().over(Window.partitionBy("cell", "part").orderBy("point", *(F.col("row")[k] for k in keys))) - 1
    # There are at most CELLS * PARTS sizes, a few megabytes.
    ranked = row.withColumn("rank", rank).join(F.broadcast(before), ["cell", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    found = ranked.join(F.broadcast(places), (ranked["cell"] == places["cell"]) & F.expr("rank >= first and rank < end"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")]
    return found.select(*kept, "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharded(docs, ["doc_id"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
