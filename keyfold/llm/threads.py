"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.ranking import FEW, running_sums
from keyfold.operators.prefix import prefix_max
from keyfold.session import stored

#: Turns of a conversation that one task takes.
PART = 4096

#: Bytes of ids joined before they are handed on.
CHUNK = 1 << 20


def numbered(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``role`` and ``text`` of every turn, in the order of ``turn_col``.

    A null turn comes first; equal ones are ordered by role and text.  Null roles and
    texts become empty.  Turns without a conversation are left out.  Long
    conversations are numbered in parts.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    order = F.coalesce(F.col(turn_col).cast("long"), F.lit(-(1 << 62)))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), order.alias("order"), empty(role_col).alias("role"), empty(text_col).alias("text"), F.lit(1).cast("long").alias("one")
    )
    placed = prefix_max(rows, ["conv_id"], "order", "one", "depth", bucket_width=PART, tiebreak=["role", "text"], how="sum")
    return placed.select("conv_id", "depth", "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each numbered turn a 128-bit key of all turns up to it, ``k1`` and ``k2``, and of those before it, ``p1`` and ``p2``."""
    keys = ["k1", "k2"]
    turn = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(k) for seed, k in enumerate(keys)]
    rows = turns.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), *turn, F.floor(F.col("depth") / PART).alias("part"))
    inside = Window.partitionBy("conv_id", "part").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*(F.bit_xor(k).alias(k) for k in keys))
    carried = parts.select("conv_id", "part", *(F.bit_xor(k).over(earlier).alias(f"c{k}") for k in keys)).where("part > 0")
    summed = rows.select("conv_id", "part", "depth", "bytes", *(F.struct(F.col(k).alias("own"), F.bit_xor(k).over(inside).alias("all")).alias(k) for k in keys))
    found = summed.join(carried, ["conv_id", "part"], "left")
    key = lambda k: F.col(f"{k}.all").bitwiseXOR(F.coalesce(f"c{k}", F.lit(0)))
    before = [key(k).bitwiseXOR(F.col(f"{k}.own")).alias(f"p{k[1]}") for k in keys]
    return found.select("conv_id", "depth", "bytes", *(key(k).alias(k) for k in keys), *before)


def _joined_ids(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ascending ``conv_id`` of each ``depth, k1, k2``, joined by commas.

    Ids are sorted and joined by range, so those of a very common conversation are
    spread over tasks; only their joined text meets in one place, to be hashed in order.
    """
    node = ["depth", "k1", "k2"]
    schema = "depth long, k1 long, k2 long, first long, ids string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = []
            for *key, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if not rows or rows[-1][:3] != key or rows[-1][5] > CHUNK:
                    rows.append([*key, conv, [], 0])
                rows[-1][4].append(str(conv))
                rows[-1][5] += len(rows[-1][4][-1]) + 1
            if rows:
                d, k1, k2, first, ids, _ = zip(*rows)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (d, k1, k2, first)), pa.array(map(",".join, ids), pa.string())], [*node, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *now, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                if now == key:
                    state.update(b",")
                elif key is not None:
                    done.append((*key, state.hexdigest()))
                if now != key:
                    key, state = now, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], [*node, "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())], [*node, "ends_sha256"])

    parts = ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id").select(*node, "conv_id").mapInArrow(join, schema)
    return parts.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(digest, "depth long, k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, few: int = FEW) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (see :func:`numbered`).

    A node is a sequence of ``depth`` turns, equal in role and text; its members
    are the conversations that begin with it, and the root (depth 0) has all of them.
    ``conversations`` may name, in ``conv_id``, some that have no turns.  Without any
    conversation there is no node.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that of
    the parent), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes`` (below the node and at
    it: childless nodes, and the bytes of last texts that all members but one need not
    repeat), and ``ends_sha256`` of the members that end at the node.

    Every node has an arc that enters and one that leaves it.  Linked in the order
    of a walk around the trie, they form one list; a subtree is what lies between
    its two arcs, so its totals are differences of running sums along the list.
    """
    paths = stored(_prefixes(numbered(turns)), "paths")
    ids = paths.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    ends = ids.distinct().join(paths.groupBy("conv_id").agg(F.max(F.struct("depth", "k1", "k2")).alias("end")), "conv_id", "left")
    ends = stored(ends.select("conv_id", *(F.coalesce(f"end.{c}", F.lit(0)).cast("long").alias(c) for c in ("depth", "k1", "k2"))), "ends")

    found = paths.groupBy("depth", "k1", "k2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"), F.min("p1").alias("p1"), F.min("p2").alias("p2"))
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(c) for c in ("depth", "k1", "k2")), "conv_id", "n_convs", zero.alias("bytes"), zero.alias("p1"), zero.alias("p2"))
    nodes = stored(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")

    # Below a depth of one the parent is looked up; adaptive joins split a parent of very many children.
    top = nodes.where("depth = 0").select("node", "conv_id").first()
    above = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    lower = nodes.where("depth > 1").join(above, ["depth", "p1", "p2"])
    upper = nodes.where("depth < 2").withColumns({c: F.when(F.col("depth") == 1, F.lit(v)).cast("long") for c, v in zip(("parent", "parent_conv_id"), top or (None, None))})
    nodes = stored(lower.unionByName(upper).drop("p1", "p2"), "nodes_with_parents")

    below = nodes.where("parent is not null")
    children = below.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.max("node").alias("last_child"))
    # Siblings are walked in the order of their numbers, which rise within parts of 2 ** 33.
    siblings = prefix_max(below.select("parent", "node", F.col("node").alias("same")), ["parent"], "node", "same", "sibling", bucket_width=1 << 33, peers=False)
    linked = nodes.join(children, "node", "left").join(siblings.select("node", "sibling"), "node", "left")
    linked = stored(linked.withColumn("n_children", F.coalesce("n_children", zero)), "linked")

    leave = lambda node: F.col(node) * 2 + 1
    enters = F.struct(
        (F.col("node") * 2).alias("id"),
        F.coalesce(leave("sibling"), F.col("parent") * 2).alias("prev"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
    )
    leaves = F.struct(leave("node").alias("id"), F.coalesce(leave("last_child"), F.col("node") * 2).alias("prev"), zero.alias("n_leaves"), zero.alias("saved_bytes"))
    totals = ["n_leaves", "saved_bytes"]
    sums = running_sums(linked.select(F.explode(F.array(enters, leaves)).alias("arc")).select("arc.*"), totals, few)
    entered = F.col("id") % 2 == 0
    own = {"n_leaves": enters["n_leaves"], "saved_bytes": enters["saved_bytes"]}
    between = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(*(F.sum(F.when(entered, -F.col(t)).otherwise(F.col(t))).alias(f"after_{t}") for t in totals))
    whole = linked.join(between, "node").select("*", *((F.col(f"after_{t}") + own[t]).alias(t) for t in totals))

    digests = _joined_ids(ends)
    none = F.lit(hashlib.sha256().hexdigest())
    return whole.join(digests, ["depth", "k1", "k2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
