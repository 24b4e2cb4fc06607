"""Benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units become typed
placeholders.  Windows of template words are joined by hash, and a match counts
only if the values behind the placeholders correspond: each value of the
question always stands for the same value of the document.  Questions too short
for a window are looked up as whole sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.arrays import Block, Words, blocks, mix, span_hashes, window_hashes, words
from keyfold.llm.tables import bitmap, in_bitmap
from keyfold.session import ship_package, stored

#: Words that are units when they follow a number.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres
mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons
ml l liter liters litre litres gallon gallons cup cups
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degrees mph kmh watt watts volt volts
""".split()

WINDOW = 5

#: A window needs this many words that are not placeholders.
LITERALS = 2

#: The reading of a text as whole sentences, see :func:`readings`.
SENTENCES = 2

_BYTE = np.arange(256)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_WORD = _DIGIT | _UPPER | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
_LOWER = np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint8)
_POINT = np.isin(_BYTE, list(b".,"))
_STOP = np.isin(_BYTE, list(b".!?:\n"))

_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _hash_words(found: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(found).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in found])
    return span_hashes(data, np.r_[0, ends[:-1]], ends)


class Reading(NamedTuple):
    """Windows of a block's texts: where their words lie, where each begins, its key, and which words are placeholders."""

    words: Words
    at: np.ndarray
    keys: np.ndarray
    slot: np.ndarray


def readings(block: Block) -> Iterator[Reading]:
    """The texts of a block as templates, in three readings.

    A word is a run of letters and digits, or a number with its points.  It is a
    number if it begins with a digit, a unit if it is one of :data:`UNITS` after a
    number, and a name if it has a capital within a sentence; names in a row are one.
    The first word of a sentence has a capital anyway: the first reading takes it
    for a plain word, the second for a name.  The third has no placeholders, and
    its windows are whole sentences of any length.
    """
    data = block.data
    inside, digit = _WORD[data], _DIGIT[data]
    inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    lower = _LOWER[data]
    # Capitals from À to Þ are two bytes, the second of which tells the case.
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    lower[1:][accented] += 0x20
    upper = _UPPER[data]
    upper[:-1] |= accented

    found = words(block, inside)
    starts, ends, first = found
    if not len(starts):
        return
    plain = span_hashes(lower, starts, ends)
    stops = np.r_[0, np.cumsum(_STOP[data])]
    begins = np.ones(len(starts), bool)
    begins[1:] = stops[starts[1:]] != stops[ends[:-1]]
    begins[first[:-1][first[:-1] < len(starts)]] = True
    number = digit[starts]
    unit = np.r_[False, number[:-1]] & np.isin(plain, _hash_words(UNITS)) & ~begins

    for number_of, opening in enumerate((~begins, True)):
        name = upper[starts] & opening
        kinds = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], plain)
        keep = np.r_[True, ~(name[1:] & name[:-1] & ~begins[:-1])] | begins
        kept = np.flatnonzero(keep)
        slot = (number | name | unit)[kept]
        merged = Words(starts[kept], ends[np.r_[kept[1:], len(starts)] - 1], np.r_[0, np.cumsum(keep)][first])
        keys, whole = window_hashes(kinds[kept], merged.first, WINDOW)
        literals = np.r_[0, np.cumsum(~slot)]
        whole &= literals[np.minimum(np.arange(len(keys)) + WINDOW, len(keys))] - literals[: len(keys)] >= LITERALS
        yield Reading(merged, np.flatnonzero(whole), mix(keys[whole] + np.uint64(number_of)), slot)

    sentences = np.flatnonzero(begins)
    keys = span_hashes(plain, sentences, np.r_[sentences[1:], len(starts)])
    yield Reading(found, sentences, mix(keys + np.uint64(SENTENCES)), np.zeros(len(starts), bool))


def template_windows(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """``id``, ``reading``, ``key``, ``at`` and ``slots`` of the windows of texts (``id``, ``text``).

    ``slots`` has the value behind each placeholder of a window, in lower case,
    and null for its other words.  With ``wanted``, a bitmap of keys, other windows are left out.
    """
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in blocks(batch.column(1)):
                for number, (found, at, keys, slot) in enumerate(readings(block)):
                    if wanted is not None:
                        hit = in_bitmap(wanted.value, keys)
                        at, keys = at[hit], keys[hit]
                    text = np.searchsorted(found.first, at, "right") - 1
                    value = lambda i: block.data[found.starts[i] : found.ends[i]].tobytes().decode(errors="replace").lower() if slot[i] else None
                    slots = [[value(i) for i in range(a, a + WINDOW)] if number != SENTENCES else [] for a in at]
                    columns = [
                        pa.array([ids[block.first + t] for t in text], pa.int64()),
                        pa.array(np.full(len(at), number, np.int32)),
                        pa.array(keys.view(np.int64)),
                        pa.array(at - found.first[text]),
                        pa.array(slots, pa.list_(pa.string())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "reading", "key", "at", "slots"])

    return texts.mapInArrow(run, "id long, reading int, key long, at long, slots array<string>")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text", share: float = 0.8) -> DataFrame:
    """``id``, ``item_id``, ``share`` and ``changed`` for every document that holds a benchmark item.

    ``share`` is the part of the item's template windows found in the document, at
    least the given one, and ``changed`` the number of values that differ from the
    item's (0 for a plain copy).  Matches are grouped by how far apart the two
    texts stand; a group in which one value of the item stands for two values of
    the document is ignored.  An item too short for a template window is found
    where a document has its sentences word for word.  Null and empty texts match
    nothing; rows with a null id are not searched; rows with one id count as one text.
    """
    side = lambda df, key, text: df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    read = stored(template_windows(side(benchmark, item_col, item_text)), "items")
    templates = read.where(F.col("reading") != SENTENCES)
    short = read.where(F.col("reading") == SENTENCES).join(templates.select("id").distinct(), "id", "left_anti")
    items = stored(templates.unionByName(short), "items")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(items, "key"))
    sizes = items.groupBy(F.col("id").alias("item_id"), "reading").agg(F.count_distinct("at").alias("windows"))
    asked = items.select(F.col("id").alias("item_id"), "reading", "key", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))

    hits = template_windows(side(docs, id_col, text_col), wanted).join(asked, ["reading", "key"])
    values = F.filter(F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("given")), lambda x: x["asked"].isNotNull())
    lined_up = hits.groupBy("id", "item_id", "reading", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values")
    )
    consistent = lined_up.where(F.size("values") == F.size(F.array_distinct(F.transform("values", lambda x: x["asked"]))))
    changed = F.size(F.filter("values", lambda x: x["asked"] != x["given"]))
    by_item = consistent.groupBy("id", "item_id", "reading").agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"), F.max(changed).alias("changed"))
    found = by_item.join(sizes, ["item_id", "reading"]).withColumn("share", F.col("n") / F.col("windows")).where(F.col("share") >= share)
    return found.groupBy("id", "item_id").agg(F.max(F.struct("share", "changed")).alias("best")).select("id", "item_id", "best.*")


def leaked_questions(spark, sf_dir: str) -> DataFrame:
    """Documents of the corpus that hold a benchmark item, and which."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark).withColumnRenamed("id", "doc_id")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns as they were.

    Texts are told apart by their hash, so null and repeated ids do no harm.
    """
    text_hash = F.xxhash64("text")
    leaked = contaminated(docs.select(text_hash.alias("text_hash"), "text"), benchmark, "text_hash").select("id").distinct()
    return docs.select(F.struct("*").alias("row"), text_hash.alias("text_hash")).join(leaked, F.col("text_hash") == F.col("id"), "left_anti").select("row.*")
