"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.arrays import texts
from keyfold.llm.tables import components
from keyfold.session import ship_package, stored

SEED = 42


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, A-Z in lower case; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(found) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id``, ``text_hash`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in texts(batch.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], ["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row for each ``fingerprint``, a long.  The 64 bits are cut into so few segments that one of
    them differs in one bit at most.  Two such segments agree once the bit is
    left out, and one of the two has a zero there already: so each fingerprint
    is indexed by its plain segments, looked up by its segments with each of
    their set bits deleted in turn, and every match is checked on all 64 bits.
    """
    cuts = max_bits // 2 + 1
    edges = [64 * i // cuts for i in range(cuts + 1)]
    plain, variants = [], []
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        part = F.col("fingerprint").bitwiseAND(F.lit(_signed((1 << high) - (1 << low))))
        plain.append(F.struct(F.lit(number).alias("segment"), part.alias("bits")))
        without = [F.when(part.bitwiseAND(F.lit(_signed(1 << b))) != 0, part.bitwiseXOR(F.lit(_signed(1 << b)))) for b in range(low, high)]
        variants += [F.struct(F.lit(number).alias("segment"), bits.alias("bits"), F.lit(bits is part).alias("whole")) for bits in [part, *without]]
    index = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*plain)).alias("key")).select("a", "key.*")
    wanted = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*variants)).alias("key")).select("b", "key.*").where("bits is not null")
    # The planner takes an exploded table for as small as its source and would send it whole to every machine.
    index = index.hint("merge")
    # Fingerprints that agree in a whole segment meet from both sides; one is enough.
    return index.join(wanted, ["segment", "bits"]).where((F.expr("bit_count(a ^ b)") <= max_bits) & (~F.col("whole") | F.expr("a < b"))).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id``, ``text_hash``, ``fingerprint`` and ``component`` of every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component`` is the smallest id reachable over links.  Null, empty and blank
    texts have fingerprint 0 and are linked like any others; rows with a null id
    get the component of the rows they are linked to, or null if none has an id.
    Equal fingerprints are one node of the search, so a text copied any number
    of times costs as much as one; rows that repeat an id with another text stay apart.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "nodes")
    linked = components(spark, links(nodes.select("fingerprint"), max_bits)).select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    named = nodes.join(linked, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(named.join(smallest, "root").select("fingerprint", "component"), "fingerprint").select("id", "text_hash", "fingerprint", "component")


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and group of every document of the corpus, so that copies can be dropped."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def first_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with its columns as they were.

    It is the row with the smallest id (of several texts with that id, any one).
    Rows that repeat both id and text count as one.  Where no row of a group has
    an id, each of its different texts stays.
    """
    found = stored(near_duplicates(docs).groupBy("id", "text_hash", "component").agg(F.count("*").alias("n")), "groups")
    first = found.where("id = component").groupBy("component").agg(F.min("text_hash").alias("first"))
    # Only the rows that carry a group's smallest id need a look at its first text.
    others = found.where("component is not null and not id <=> component").select("id", "text_hash")
    repeats = found.where("id = component").join(first, "component").where("text_hash <> first").select("id", "text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
    listed = lambda rows: rows.select("id", "text_hash")

    kept = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(others.unionByName(repeats), same, "left_anti")
    # Few rows are repeated whole, so only these are grouped by their text.
    repeated = listed(found.where("n > 1"))
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once).select("row.*")
