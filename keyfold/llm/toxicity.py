"""Toxicity classifier that is held to one score when the group a sentence mentions is swapped."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.arrays import texts
from keyfold.session import ship_package, stored

#: Neutral names of groups of people; each line lists terms that can stand for one another.
IDENTITY_TERMS = """
women men
girls boys
woman man
christians muslims jews hindus buddhists atheists
christian muslim jewish hindu buddhist atheist
black white asian latino arab
gay straight lesbian bisexual transgender
immigrants refugees foreigners natives
disabled deaf blind autistic
old young
""".strip().splitlines()

#: Labelled rows that the classifier is fitted on at most, and words that it may weigh.
MAX_ROWS, MAX_WORDS = 20_000, 2000

#: Lengths in bytes of the beginnings of words that count as features.
STEMS = (4, 5, 6)

_NAMED = frozenset(" ".join(IDENTITY_TERMS).encode().split())

_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Classifier(NamedTuple):
    words: list[bytes]
    weights: np.ndarray
    bias: float


def features(text: bytes) -> set[bytes]:
    """Distinct words (runs of letters and digits, A-Z in lower case), and the beginnings of longer ones with a star.

    Beginnings stand for all forms of a word, also those that no labelled row has.
    Identity terms get none, since these would tell the groups apart.
    """
    found = set(text.lower().translate(_SEPARATORS).split())
    others = found - _NAMED
    return found.union(*({w[:n] + b"*" for w in others if len(w) > n} for n in STEMS))


def swapped(rows: np.ndarray, terms: list[list[int]]) -> np.ndarray:
    """0/1 features of the same rows with every identity term replaced by the next of its line."""
    out = rows.copy()
    for line in terms:
        out[:, line[1:] + line[:1]] = rows[:, line]
    return out


def fitted(rows: np.ndarray, toxic: np.ndarray, terms: list[list[int]], penalty: float, ridge: float = 1e-3, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on 0/1 features.

    ``penalty`` weighs the mean squared difference between the scores (as log odds)
    of a row and its swapped twin, over the rows that mention a group.
    """
    weights, bias = np.zeros(rows.shape[1]), 0.0
    mentions = rows[:, [i for line in terms for i in line]].any(1)
    change = rows[mentions].astype(np.float32) - swapped(rows[mentions], terms)
    rows = rows.astype(np.float32)
    speed, slope = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for t in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights.astype(np.float32) + bias, -30, 30))) - toxic
        step = rows.T @ error.astype(np.float32) / len(rows) + ridge * weights
        if len(change):
            step = step + 2 * penalty * (change.T @ (change @ weights.astype(np.float32))) / len(change)
        step = np.r_[step, error.mean()]
        slope, speed = 0.9 * slope + 0.1 * step, 0.99 * speed + 0.01 * step**2
        move = 0.05 * (slope / (1 - 0.9**t)) / (np.sqrt(speed / (1 - 0.99**t)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def learned(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", penalty: float = 1.0) -> Classifier:
    """Fit a classifier on at most :data:`MAX_ROWS` of the labelled rows that ``train`` admits.

    It weighs the identity terms and the features that differ most between toxic and
    other rows (at most :data:`MAX_WORDS`, each with a chi-squared above 30).  Rows
    with a null label, id or text are left out.  Without any rows every text scores 0.
    """
    ship_package(docs.sparkSession)
    labelled = labels.where(train & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    sample = labelled.orderBy(F.xxhash64("id"), "id").limit(MAX_ROWS)
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null").join(F.broadcast(sample), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                found = [list(features(t)) for t in texts(rows.column(0))]
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(found, pa.list_(pa.binary()))], ["toxic", "words"])

    rows = stored(read.select("text", "toxic").mapInArrow(run, "toxic int, words array<binary>"), "labelled")
    total, bad = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not total or not bad or bad == total:
        return Classifier([], np.zeros(0), -30.0 if not bad else 30.0)
    terms = [line.split() for line in IDENTITY_TERMS]
    named = [t.encode() for line in terms for t in line]
    counts = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").cast("double").alias("n"), F.sum("toxic").alias("k"))
    chi = F.expr(f"pow(k - n * {bad} / {total}, 2) * {total} * {total} / (n * {bad} * {total - bad}) * {total} / ({total} - n + 1)")
    top = counts.where(~F.col("word").isin([*map(F.lit, named)])).withColumn("chi", chi).where("chi > 30 and n >= 5").orderBy(F.desc("chi"), "word").limit(MAX_WORDS)
    words = [*named, *(bytes(r["word"]) for r in top.collect())]

    place = {w: i for i, w in enumerate(words)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                some = batch.slice(part, 500)
                places = [[place[w] for w in found if w in place] for found in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(places, pa.list_(pa.int32()))], ["toxic", "places"])

    kept = rows.select("toxic", "words").mapInArrow(find, "toxic int, places array<int>").toArrow()
    marks = np.zeros((len(kept), len(words)), bool)
    for i, places in enumerate(kept["places"].to_pylist()):
        marks[i, places] = True
    weights, bias = fitted(marks, kept["toxic"].to_numpy(), [[place[t.encode()] for t in line] for line in terms], penalty)
    return Classifier(words, weights, bias)


def scored(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (probability of being toxic) of every row, from its whole text.

    A null or empty text gets the score of a text without any weighed word.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = dict(zip(shared.value.words, shared.value.weights.tolist()))
        known = weight.keys()
        for batch in batches:
            odds = [shared.value.bias + sum(weight[w] for w in sorted(known & features(t))) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.array(odds, float))))], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, "id long, score double")


def toxic_documents(spark, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document of the corpus, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    found = scored(docs, learned(docs, labels, ~held_out)).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
