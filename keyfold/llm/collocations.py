"""Collocations: phrases whose words occur together more often than apart, by a distributed suffix sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.arrays import Block, blocks, mix, span_hashes, words
from keyfold.llm.tables import bitmap, in_bitmap
from keyfold.session import ship_package, stored

#: Characters that end a piece of text; phrases do not reach across them.  Spaces and tabs separate words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

#: Hash cells whose sizes decide how suffixes are dealt to tasks.
CELLS = 1 << 16

#: Bytes of text taken at once.
BLOCK = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), list(PIECE_ENDS))
_INSIDE = ~(_BREAK | np.isin(np.arange(256), list(b" \t")))


class Suffixes(NamedTuple):
    """The suffixes of a block of texts: one for each word, ``symbols`` being the numbers of its first words.

    Numbers point into ``words``; -1 stands for the end of the piece or a word that
    is too rare for any phrase.  ``text`` is the place of the suffix's text in the
    block and ``cell`` the hash cell of its two leading words; ``keys`` are hashes of ``words``.
    """

    words: pa.Array
    keys: np.ndarray
    symbols: np.ndarray
    text: np.ndarray
    cell: np.ndarray


def suffixes(block: Block, depth: int, common: np.ndarray | None = None) -> Suffixes:
    """The suffixes of a block, without words that are not in the bitmap ``common`` if there is one."""
    inside = _INSIDE[block.data]
    found = words(block, inside)
    place = np.r_[0, np.cumsum(inside)]
    offsets = np.r_[place[found.starts], place[-1]].astype(np.int32)
    letters = _LOWER[block.data[inside]]
    coded = pa.BinaryArray.from_buffers(pa.binary(), len(found.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    spans = coded.dictionary.buffers()
    ends = np.frombuffer(spans[1], np.int32)[: len(coded.dictionary) + 1].astype(np.int64)
    data = np.frombuffer(spans[2], np.uint8) if spans[2] is not None else np.zeros(0, np.uint8)
    keys = span_hashes(data, ends[:-1], ends[1:])
    numbers = coded.indices.to_numpy()
    if common is not None:
        numbers = np.where(in_bitmap(common, keys), np.arange(len(keys)), -1)[numbers]

    n = len(numbers)
    breaks = np.r_[0, np.cumsum(_BREAK[block.data])]
    joined = np.zeros(n, bool)  # the next word belongs to the same piece
    joined[:-1] = breaks[found.ends[:-1]] == breaks[found.starts[1:]]
    last = found.first[1:][np.diff(found.first) > 0] - 1
    joined[last] = False
    symbols = np.full((depth, n + depth), -1, np.int32)
    symbols[0, :n] = numbers
    for d in range(1, depth):
        symbols[d, :n] = np.where(joined & (symbols[d - 1, :n] >= 0), symbols[d - 1, 1 : n + 1], -1)

    hashes = np.r_[keys, np.uint64(0)]
    pair = hashes[symbols[0, :n]] * np.uint64(3)
    if depth > 1:
        pair = pair + hashes[symbols[1, :n]]
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    return Suffixes(coded.dictionary.cast(pa.string()), keys, symbols[:, :n], text, (mix(pair) % np.uint64(CELLS)).astype(np.int64))


def frequent(symbols: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of suffixes, with the sizes of its equal partitions as counts.

    ``symbols`` has a row for each depth.  Every pass splits all open partitions at
    once by a pivot symbol of their own into smaller, equal and greater.  The
    equal one is a prefix that its suffixes share; it is sorted on by the next
    symbol, down to the last row.  Partitions of fewer than ``least`` suffixes
    are abandoned, as no prefix in them can occur more often.  Yields, for each pass, the depths
    of the prefixes found, one of their suffixes and their counts.
    """
    depths = len(symbols)
    pointers = np.arange(symbols.shape[1], dtype=np.int32)
    sizes, depth = np.array([len(pointers)]), np.array([0])
    while len(pointers) and len(sizes):
        starts = np.cumsum(sizes) - sizes
        pivot = symbols[depth, pointers[starts + sizes // 2]]
        part = np.repeat(np.arange(len(sizes)), sizes)
        symbol = symbols[depth[part], pointers]
        side = np.sign(symbol - pivot[part]).astype(np.int8) + np.int8(1)
        split = np.bincount(part * 3 + side, minlength=3 * len(sizes)).reshape(-1, 3)

        equal = (split[:, 1] >= least) & (pivot >= 0)
        if equal.any():
            # The pivot's own suffix stands for its prefix.
            yield depth[equal], pointers[(starts + sizes // 2)[equal]], split[equal, 1]
        going = np.stack([split[:, 0] >= least, equal & (depth + 1 < depths), split[:, 2] >= least], 1)
        kept = going[part, side]
        pointers, side = pointers[kept], side[kept]
        pointers = np.concatenate([pointers[side == s] for s in range(3)])
        sizes = np.concatenate([split[going[:, s], s] for s in range(3)])
        depth = np.concatenate([depth[going[:, s]] + (s == 1) for s in range(3)])


def word_counts(texts: DataFrame, depth: int) -> DataFrame:
    """``n`` of every ``lang`` and ``word`` with its ``key``, and of every hash ``cell`` of leading words (where the others are null)."""
    names = ["lang", "word", "key", "cell", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        counts: Counter = Counter()

        def table() -> pa.RecordBatch:
            langs, found, keys = zip(*counts) if counts else ((), (), ())
            columns = [pa.array(langs, pa.string()), pa.array(found, pa.string()), pa.array(keys, pa.int64()), pa.nulls(len(langs), pa.int32())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], names)

        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for block in blocks(batch.column(1), BLOCK):
                found = suffixes(block, depth)
                cells += np.bincount(found.cell, minlength=CELLS)
                lang = langs.indices.to_numpy()[block.first :][found.text]
                known = list(zip(found.words.to_pylist(), found.keys.view(np.int64).tolist()))
                for number, name in enumerate(langs.dictionary.to_pylist()):
                    n = np.bincount(found.symbols[0][lang == number], minlength=len(known))
                    seen = np.flatnonzero(n)
                    counts.update({(name, *known[i]): c for i, c in zip(seen.tolist(), n[seen].tolist())})
                if len(counts) > 1 << 18:
                    yield table()
                    counts.clear()
        yield table()
        used = np.flatnonzero(cells)
        empty = [pa.nulls(len(used), kind) for kind in (pa.string(), pa.string(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(used, pa.int32()), pa.array(cells[used])], names)

    return texts.mapInArrow(run, "lang string, word string, key long, cell int, n long").groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


class Routes(NamedTuple):
    """How suffixes are dealt: those of a cell to ``parts`` routes from ``first`` on."""

    first: np.ndarray
    parts: np.ndarray


def routes(sizes: np.ndarray, most: int) -> Routes:
    """Routes of about ``most`` suffixes: small cells share one, large cells have several."""
    parts = -(-sizes // most)
    alone = parts > 1
    first = np.cumsum(np.where(alone, 0, sizes)) // most
    after = int(first[-1]) + 1
    first[alone] = after + np.cumsum(parts[alone]) - parts[alone]
    return Routes(first, np.maximum(parts, 1))


def phrase_counts(texts: DataFrame, dealt: Routes, common: np.ndarray, depth: int, least: int) -> DataFrame:
    """``n`` of every ``lang`` and ``phrase`` of 2 to ``depth`` words found ``least`` times or more.

    ``common`` is a bitmap of the words that occur so often themselves.
    """
    shared = texts.sparkSession.sparkContext.broadcast((dealt, common))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt, common = shared.value
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for block in blocks(batch.column(1), BLOCK):
                found = suffixes(block, depth, common)
                joined = np.flatnonzero(found.symbols[1] >= 0)  # a last word begins no phrase
                cell = found.cell[joined]
                parts = dealt.parts[cell]
                route = dealt.first[cell] + np.arange(len(cell)) % parts
                order = np.argsort(route, kind="stable")
                lang = langs.indices.to_numpy()[block.first :][found.text[joined]]
                edges = np.r_[0, np.flatnonzero(np.diff(route[order])) + 1, len(order)]
                rows: tuple[list, ...] = ([], [], [], [], [], [])
                for a, b in zip(edges[:-1], edges[1:]) if len(order) else ():
                    members = order[a:b]
                    used, local = np.unique(found.symbols[:, joined[members]], return_inverse=True)
                    # The end of a piece keeps number -1.
                    ended = int(used[0] < 0)
                    symbols = np.vstack([lang[members], local.reshape(depth, -1) - ended])
                    width = 2 if symbols.max() < 1 << 15 else 4
                    names = found.words.take(pa.array(used[ended:]))
                    row = int(route[members[0]]), bool(parts[members[0]] > 1), langs.dictionary, names, width, symbols.astype(f"<i{width}").tobytes()
                    for column, value in zip(rows, row):
                        column.append(value)
                lists = lambda arrays: pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(x) for x in arrays])].astype(np.int32), pa.concat_arrays(arrays))
                if rows[0]:
                    columns = [pa.array(rows[0], pa.int64()), pa.array(rows[1]), lists(rows[2]), lists(rows[3]), pa.array(rows[4], pa.int32()), pa.array(rows[5], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["route", "split", "langs", "words", "width", "symbols"])

    def sort(table: pa.Table) -> pa.Table:
        def merged(name: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            """Distinct strings of all rows, their numbers, and where each row's strings begin."""
            column = table[name].combine_chunks()
            coded = column.flatten().dictionary_encode()
            return coded.dictionary, np.r_[coded.indices.to_numpy(), np.int32(-1)], np.r_[0, np.cumsum(column.value_lengths().to_numpy())]

        (langs, lang_of, lang_at), (names, name_of, name_at) = merged("langs"), merged("words")
        parts = []
        for i, (width, data) in enumerate(zip(table["width"].to_pylist(), table["symbols"].to_pylist())):
            symbols = np.frombuffer(data, f"<i{width}").astype(np.int64).reshape(depth + 1, -1)
            parts.append(np.vstack([lang_of[symbols[:1] + lang_at[i]], name_of[np.where(symbols[1:] < 0, -1, symbols[1:] + name_at[i])]]))
        symbols = np.hstack(parts, dtype=np.int32)
        # The other parts of a split cell may hold more of the same phrase, so nothing is abandoned there.
        found = [x for x in frequent(symbols, 1 if table["split"][0].as_py() else least)]
        depths, pointers, n = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        results = []
        for size in range(2, depth + 1):
            of_size = depths == size
            at = pointers[of_size]
            phrase = pc.binary_join_element_wise(*(names.take(pa.array(symbols[d, at])) for d in range(1, size + 1)), " ")
            results.append(pa.table([langs.take(pa.array(symbols[0, at])), phrase, pa.array(n[of_size], pa.int64())], ["lang", "phrase", "n"]))
        return pa.concat_tables(results)

    rows = texts.mapInArrow(deal, "route long, split boolean, langs array<string>, words array<string>, width int, symbols binary")
    counted = rows.groupBy("route").applyInArrow(sort, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    max_words: int = 3,
    least: int = 10,
    inside: int = 50,
    top: int = 2000,
    route_words: int = 1 << 19,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Texts are cut into pieces at punctuation and line ends, and these into words
    at spaces and tabs, A-Z in lower case.  Phrases of 2 to ``max_words`` words
    that occur ``least`` times are cut in two at every place; the score of a cut
    is ``1000000 * a * a / (l * r)``, rounded down, for ``a`` occurrences of the phrase, ``l``
    of its first and ``r`` of its second part, and the lowest one counts (the
    earliest of equal ones).  A phrase is left out if a longer one that holds it
    has at least ``inside`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  A null language is ``und``; null, empty and blank texts
    add nothing.

    Suffixes go to tasks by their two leading words, about ``route_words`` to each; a pair
    that is more frequent is dealt to several, whose counts are added up.  Words found
    fewer than ``least`` times are in no phrase and end a suffix.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counted = stored(word_counts(texts, max_words), "word_counts")
    sizes = np.zeros(CELLS, np.int64)
    for row in counted.where("cell is not null").select("cell", "n").collect():
        sizes[row["cell"]] = row["n"]
    single = counted.where("cell is null")
    common = bitmap(single.where(F.col("n") >= least), "key")
    phrases = stored(phrase_counts(texts, routes(sizes, route_words), common, max_words, least), "phrases")

    # Both parts of every cut look their counts up in one join.
    parts = F.expr(
        "flatten(transform(sequence(1, size(w) - 1), k -> array("
        "named_struct('k', k, 'left', true, 'part', array_join(slice(w, 1, k), ' ')), "
        "named_struct('k', k, 'left', false, 'part', array_join(slice(w, k + 1, size(w) - k), ' ')))))"
    )
    cuts = phrases.withColumn("w", F.split("phrase", " ")).select("lang", "phrase", F.col("n").alias("a"), F.explode(parts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    known = phrases.unionByName(single.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n")).withColumnRenamed("phrase", "part")
    sides = cuts.join(known, ["lang", "part"])
    found = sides.groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
    exact = "(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    lowest = found.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))

    within = F.expr("flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    longer = phrases.withColumn("w", F.split("phrase", " ")).where("size(w) > 2").select("lang", F.explode(within).alias("phrase"), F.col("n").alias("longer"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = lowest.join(longest, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = single.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def common_phrases(spark, sf_dir: str) -> DataFrame:
    """The phrases of the corpus that could be single entries of a vocabulary, by language."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
