"""Likelihood of texts under a hidden Markov model of their words.

The model's states emit symbols: the most frequent words, and classes of all
other words by their ending.  Within its class a word has its count, and the state
it occurs in most, in a distributed table that grows with the corpus and is
joined to the texts.  So the model that tasks need has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.arrays import Block, blocks, mix, span_hashes, words
from keyfold.llm.markov import Chain, drawn, estimated, expected, forward, posterior, steps, summed
from keyfold.session import ship_package, stored

#: Words with a symbol of their own (the end is one), and classes of the others.
OWN, CLASSES = 16_000, 512

#: Documents (of under 10,000 tokens) on which the chain is warmed up before it sees the corpus.
WARM_UP = 2000

#: Rounds over the corpus end when one adds less than this to the mean log likelihood of a token, or after ``ROUNDS``.
SETTLED, ROUNDS = 0.002, 8

#: How much a word of a class leans to the state it occurs in most, against its share of the class.
LEAN = 0.2

#: The key of the end of a text; no word is empty.
END = 0

_TEXT_BYTES, _KEYS = 1 << 22, 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class Tokens(NamedTuple):
    """The tokens of a block of texts, each text with its end: their numbers in ``keys``, and where each text begins."""

    numbers: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    classes: np.ndarray


def tokens(block: Block) -> Tokens:
    """Words between ASCII spaces, A-Z in lower case, as 64-bit keys."""
    inside = ~_SPACE[block.data]
    found = words(block, inside)
    place = np.r_[0, np.cumsum(inside)]
    offsets = np.r_[place[found.starts], place[-1]].astype(np.int32)
    coded = pa.BinaryArray.from_buffers(pa.binary(), len(found.starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[block.data[inside]])]).dictionary_encode()
    spans = coded.dictionary.buffers()
    ends = np.frombuffer(spans[1], np.int32)[: len(coded.dictionary) + 1].astype(np.int64)
    data = np.frombuffer(spans[2], np.uint8) if spans[2] is not None else np.zeros(0, np.uint8)
    keys = np.r_[span_hashes(data, ends[:-1], ends[1:]), np.uint64(END)]
    # A word's class is a hash of its last three bytes.
    tail = np.maximum(ends[1:] - 3, ends[:-1])
    classes = np.r_[OWN + (span_hashes(data, tail, ends[1:]) % np.uint64(CLASSES)).astype(np.int16), 0].astype(np.int16)
    numbers = np.insert(coded.indices.to_numpy().astype(np.int32), found.first[1:], len(keys) - 1)
    return Tokens(numbers, found.first + np.arange(len(found.first)), keys, classes)


def word_counts(docs: DataFrame) -> DataFrame:
    """``key``, ``class`` and ``n`` of every token in ``text``, the ends of texts included."""

    def table(parts: list[tuple]) -> pa.RecordBatch:
        keys, classes, n = map(np.concatenate, zip(*parts))
        distinct, at, number = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(number, n, len(distinct)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(classes[at]), pa.array(total)], ["key", "class", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for block in blocks(batch.column(0), _TEXT_BYTES):
                found = tokens(block)
                parts.append((found.keys, found.classes, np.bincount(found.numbers, minlength=len(found.keys))))
                size += len(found.keys)
                if size > _KEYS:
                    yield table(parts)
                    parts, size = [], 0
        if parts:
            yield table(parts)

    counted = docs.select("text").mapInArrow(run, "key long, class short, n long")
    return counted.groupBy("key").agg(F.min("class").alias("class"), F.sum("n").alias("n")).where("n > 0")


class Lexicon(NamedTuple):
    """The most frequent words by ``keys``, which rise, with their ``symbols`` and counts ``n`` by symbol.

    ``size`` has for each class the tokens and words without a symbol of their
    own, plus one for all unknown words; ``share`` is that of each symbol.
    """

    keys: np.ndarray
    symbols: np.ndarray
    n: np.ndarray
    size: np.ndarray
    share: np.ndarray


def lexicon(counts: DataFrame) -> Lexicon:
    top = counts.where(F.col("key") != END).orderBy(F.desc("n"), "key").limit(OWN - 1).toArrow()
    end = counts.where(F.col("key") == END).agg(F.sum("n")).first()[0] or 0
    keys = np.r_[np.uint64(END), top["key"].to_numpy().view(np.uint64)]
    n = np.zeros(OWN, np.int64)
    n[: len(keys)] = np.r_[end, top["n"].to_numpy()]
    size = np.ones(CLASSES, np.int64)
    for r in counts.where(F.col("key") != END).groupBy("class").agg(F.sum(F.col("n") + 1).alias("size")).collect():
        size[r["class"] - OWN] += r["size"]
    np.subtract.at(size, top["class"].to_numpy() - OWN, top["n"].to_numpy() + 1)
    share = np.r_[n + 1.0, size]
    order = np.argsort(keys)
    return Lexicon(keys[order], order.astype(np.int16), n, size, share / share.sum())


def _packed(numbers: np.ndarray, kind: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype(kind).tobytes())


def _symbols(row: dict) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(row["symbols"]), "<i2")


def _slots(row: dict) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(row["slots"]), "<i4"), dtype=np.int64)


def encoded(docs: DataFrame, known: Lexicon) -> DataFrame:
    """Blocks of texts as symbols: one row for many documents.

    ``ids`` and ``held_out`` have an entry for each document, ``first`` the places where
    they begin and end in ``symbols``.  ``words`` are the keys of the different words
    without a symbol of their own, and ``slots`` the place in it of each such token, as
    the step from the one before.  ``symbols`` and ``slots`` are compressed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    schema = "ids array<long>, held_out array<boolean>, first binary, symbols binary, words array<long>, slots binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = shared.value
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for batch in batches:
            for block in blocks(batch.column(2), _TEXT_BYTES):
                found = tokens(block)
                at = np.minimum(np.searchsorted(lex.keys, found.keys), len(lex.keys) - 1)
                own = lex.keys[at] == found.keys
                symbols = np.where(own, lex.symbols[at], found.classes)[found.numbers]
                slot = (np.cumsum(~own) - 1)[found.numbers[symbols >= OWN]]
                rows = slice(block.first, block.first + len(found.first) - 1)
                data = [found.first.astype("<i8").tobytes(), _packed(symbols, "<i2")]
                columns = [*(one(batch.column(i)[rows]) for i in (0, 1)), *(pa.array([x], pa.binary()) for x in data)]
                columns += [one(pa.array(found.keys[~own].view(np.int64))), pa.array([_packed(np.diff(slot, prepend=0), "<i4")], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


def _block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a block's row, the starts and lengths of its documents, and those not held out."""
    first = np.frombuffer(row["first"], "<i8")
    return _symbols(row), first[:-1], np.diff(first), np.flatnonzero(~np.array(row["held_out"], bool))


def _sample(table: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of :data:`WARM_UP` documents chosen by hash, and where each begins and ends."""
    most = np.uint64(min(1.0, 3 * WARM_UP / max(documents, 1)) * (2**63 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, starts, lengths, training = _block(row)
                drawn_ = mix(np.uint64(row["block"] + 1) * np.uint64(0x9E3779B97F4A7C15) + training.astype(np.uint64)) >> np.uint64(1)
                chosen = (drawn_ <= most) & (lengths[training] < 10_000)
                data = [symbols[starts[i] : starts[i] + lengths[i]].tobytes() for i in training[chosen]]
                yield pa.RecordBatch.from_arrays([pa.array(drawn_[chosen].view(np.int64)), pa.array(data, pa.binary())], ["drawn", "symbols"])

    rows = table.select("block", "first", "symbols", "held_out").mapInArrow(run, "drawn long, symbols binary").orderBy("drawn", "symbols").limit(WARM_UP).collect()
    texts = [np.frombuffer(bytes(r["symbols"]), "<i2") for r in rows]
    return np.concatenate([np.zeros(0, np.int16), *texts]), np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)


def trained(table: DataFrame, known: Lexicon, documents: int, states: int, seed: int) -> tuple[Chain, DataFrame]:
    """Fit a chain to the documents not held out: a warm-up on a sample, then Baum-Welch over all until the likelihood settles.

    In a round every task adds up the expected counts of its documents and Spark sums
    them by symbol; what reaches the driver has the size of the model.  A last pass
    finds the state in which each other word occurs most: the table returned, of ``word`` and
    ``state``, stays distributed.
    """
    chain = drawn(known.share, states, seed)
    names = [f"state_{s}" for s in range(states)]
    values, offsets = _sample(table, documents)
    for _ in range(25 if len(values) else 0):
        chain = estimated(expected(chain, values, offsets[:-1], np.diff(offsets)), known.share)

    before, size = -np.inf, len(known.share) + states + 1
    for _ in range(ROUNDS):
        shared = table.sparkSession.sparkContext.broadcast(chain)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            # The last row has the log likelihood and the number of tokens.
            total = np.zeros((size + 1, states))
            for batch in batches:
                for row in batch.to_pylist():
                    symbols, starts, lengths, training = _block(row)
                    if len(training):
                        laid, probability, changes, logs = posterior(shared.value, symbols, starts[training], lengths[training])
                        total[:-1] += np.vstack([summed(laid.symbols, probability, len(known.share)), changes])
                        total[-1, :2] += logs, len(laid.symbols)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), *(pa.array(c) for c in total.T)], ["item", *names])

        counted = table.select("first", "symbols", "held_out").mapInArrow(run, ", ".join(["item long", *(f"{s} double" for s in names)]))
        sums = counted.groupBy("item").agg(*(F.sum(s).alias(s) for s in names)).toArrow().sort_by("item")
        total = np.stack([sums[s].to_numpy() for s in names], 1)
        if not len(total) or not total[-1, 1]:
            break
        chain = estimated(total[:-1], known.share)
        mean = total[-1, 0] / total[-1, 1]
        if mean - before < SETTLED:
            break
        before = mean
    last = table.sparkSession.sparkContext.broadcast(chain)

    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, starts, lengths, training = _block(row)
                if not len(training) or not row["words"]:
                    continue
                laid, probability, _, _ = posterior(last.value, symbols, starts[training], lengths[training])
                slots = np.full(len(symbols), -1)
                slots[symbols >= OWN] = _slots(row)
                slot = slots[laid.position]
                by_state = summed(slot[slot >= 0], probability[slot >= 0], len(row["words"]))
                seen = np.flatnonzero(by_state.sum(1))
                most = by_state[seen].argmax(1)
                columns = [pa.array(np.array(row["words"])[seen]), pa.array(most.astype(np.int8)), pa.array(by_state[seen, most].astype(np.float32))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "state", "weight"])

    leaning = table.select("first", "symbols", "held_out", "words", "slots").mapInArrow(lean, "word long, state byte, weight float")
    by_state = leaning.groupBy("word", "state").agg(F.sum("weight").alias("weight"))
    return chain, by_state.groupBy("word").agg(F.max(F.struct("weight", "state"))["state"].alias("state"))


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", *, states: int = 8, seed: int = 42) -> DataFrame:
    """Log10 probability of every text under the model learned from those not ``held_out``.

    Tokens are words (A-Z in lower case, separated by ASCII spaces) and one end.
    ``score`` is that of the hidden Markov model, by the scaled forward recursion
    over the whole text; ``base_score`` that of single tokens with one added to
    their counts.  Also returned are ``id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training) and ``train_tokens``.  A null text is empty: one
    token, the end.  A null ``held_out`` is false.  Every row is scored by itself,
    so null and repeated ids do no harm.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    counts = stored(word_counts(rows.where("not held_out")), "words")
    total, different = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    known = lexicon(counts)
    table = stored(encoded(rows, known), "symbols")
    chain, leaning = trained(table, known, int(known.n[0]), states, seed)

    # A word's probability in its class is a mix of two: its share of the class, and its
    # share of those words of the class that lean to the state.  Both add up to one.
    vocabulary = stored(counts.join(leaning.withColumnRenamed("word", "key"), "key").select(F.col("key").alias("word"), "class", "n", "state"), "vocabulary")
    leans = np.zeros((CLASSES, states))
    for r in vocabulary.groupBy("class", "state").agg(F.sum("n").alias("n")).collect():
        leans[r["class"] - OWN, r["state"]] = r["n"]
    shared = spark.sparkContext.broadcast((chain, known, leans))

    wanted = table.select("block", F.posexplode("words").alias("slot", "word"))
    both = (F.col("n") * states + F.col("state")).alias("both")
    found = wanted.join(vocabulary.select("word", both), "word").groupBy("block").agg(F.collect_list(F.struct("slot", "both")).alias("found"))
    joined = table.join(found, "block", "left").select("ids", "held_out", "first", "symbols", "slots", F.size("words").alias("others"), "found.slot", "found.both")
    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, known, leans = shared.value
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                symbols, starts, lengths, _ = _block(row)
                # The last place stands for tokens with a symbol of their own.
                n, state = np.zeros(row["others"] + 1, np.int64), np.full(row["others"] + 1, -1)
                if row["slot"]:
                    n[row["slot"]], state[row["slot"]] = np.divmod(row["both"], states)
                rare = symbols >= OWN
                slot = np.full(len(symbols), row["others"])
                slot[rare] = _slots(row)
                count = np.where(rare, n[slot], known.n[np.where(rare, 0, symbols)])
                base = np.log10((count + 1) / (total + different + 1))
                group = symbols[rare].astype(int) - OWN
                within = np.zeros(len(symbols))
                within[rare] = np.log10((count[rare] + 1) / known.size[group])

                factors = np.ones((len(symbols), len(chain.start)), np.float32)
                factors[rare] = 1 - LEAN
                leaning = np.flatnonzero(rare)[state[slot[rare]] >= 0]
                to, of = state[slot[leaning]], symbols[leaning].astype(int) - OWN
                factors[leaning, to] += LEAN * count[leaning] * known.size[of] / (leans[of, to] * (count[leaning] + 1))

                logs = np.zeros(len(starts))
                for part in np.array_split(np.argsort(lengths, kind="stable"), max(1, len(symbols) >> 18)):
                    if len(part):
                        laid = steps(symbols, starts[part], lengths[part])
                        logs[part] = forward(chain, laid, factors=factors[laid.position])[2]
                by_text = lambda values: np.add.reduceat(values, starts)
                columns = [row["ids"], row["held_out"], lengths, by_text((count > 0).astype(np.int64)), np.full(len(starts), total), by_text(base), logs / np.log(10) + by_text(within)]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _KINDS)], [c.split()[0] for c in schema.split(", ")])

    return joined.mapInArrow(run, schema)


_KINDS = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]


def text_likelihood(spark, sf_dir: str) -> DataFrame:
    """Score of every document of the corpus; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scored(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out).withColumnRenamed("id", "doc_id")
