"""Quality of documents by weak supervision: rules vote or abstain, and their accuracies are learned."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.session import stored

WINDOW = 5

SPACES = " \t\n\x0b\x0c\r"

SYMBOLS = "#*$%&|<>"

#: Measures of a text, in the order :func:`measured` returns them.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

#: Each rule names when a text looks good and when it looks bad; in between it abstains.
RULES = {
    "length": ("n_words >= 50", "n_words < 10"),
    "word_length": ("word_chars between 3 * n_words and 10 * n_words", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    "symbols": ("100 * n_symbols < n_words", "10 * n_symbols > n_words"),
    "repeated_lines": ("n_lines > 1 and n_dup_lines = 0", "n_dup_lines > 1 and 10 * n_dup_lines > 3 * n_lines"),
    "repeated_words": ("n_words >= 20 and 50 * n_repeat_words < n_words", "5 * n_repeat_words > n_words"),
}

#: The rules accuse only plain cases: at most this share of good texts.
MAX_FALSE_ALARMS = 0.01


class VoteModel(NamedTuple):
    """Share of good texts, and how often each rule, when it votes, calls a good or a bad text bad."""

    prior: float
    false_alarms: dict[str, float]
    caught: dict[str, float]


def measured(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``row``, a struct of the columns of ``df``, and the long :data:`MEASURES` of its text.

    Words are runs of characters other than the six ASCII spaces.
    ``n_repeat_words`` counts the words that lie in a window of five words found
    twice or more in the text; ``n_dup_lines`` the lines with a word that equal
    an earlier one.  Null, empty and blank texts measure zero throughout.
    """
    row = df.select(F.struct("*").alias("row"))
    text = row.select("row", F.coalesce(F.col("row").getField(text_col), F.lit("")).alias("text"))
    # Plain replacements and a split at one character take half the time of patterns.
    spaced, plain = F.col("text"), F.col("text")
    for space in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    split = text.select(
        "row",
        F.array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        (F.length("text") - F.length(plain)).cast("long").alias("n_symbols"),
    )
    hashed = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))
    windows = hashed.withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW), window)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("ordered", k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("ordered", k + 1)["h"] == x["h"], F.lit(False))
    at = ordered.withColumn("at", F.sort_array(F.transform(F.filter("ordered", same), lambda x: x["i"])))
    covered = F.transform("at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    measures = at.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
    # The optimizer moves no filter below inline(), so it can't repeat all this work in one.
    return measures.select("row", F.inline(F.array(F.struct(*MEASURES))))


def _votes() -> list[Column]:
    return [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(name) for name, (good, bad) in RULES.items()]


def _evidence(model: VoteModel, rule: str) -> dict[int, float]:
    """What a vote adds to the log odds that a text is good; abstaining adds nothing."""
    alarm, caught = model.false_alarms[rule], model.caught[rule]
    return {1: math.log((1 - alarm) / (1 - caught)), -1: math.log(alarm / caught), 0: 0.0}


def fit(measures: DataFrame, rounds: int = 30) -> VoteModel:
    """Learn the share of good texts and the rules' accuracies from their votes alone.

    Texts are first counted by pattern of votes.  There are at most 3 to the power
    of the number of rules of these, so expectation-maximisation needs no further
    pass over the texts.  A rule's rate of false alarms is held to
    :data:`MAX_FALSE_ALARMS` and below the rate at which it catches bad texts, which
    keeps "good" from changing sides.  Without texts the starting values are returned.
    """
    patterns = measures.select(*_votes()).groupBy(*RULES).agg(F.count("*").alias("n")).collect()
    total = sum(x["n"] for x in patterns)
    model = VoteModel(0.8, dict.fromkeys(RULES, MAX_FALSE_ALARMS), dict.fromkeys(RULES, 0.3))
    for _ in range(rounds if total else 0):
        evidence = {r: _evidence(model, r) for r in RULES}
        prior = math.log(model.prior / (1 - model.prior))
        good = [x["n"] / (1 + math.exp(-prior - sum(evidence[r][x[r]] for r in RULES))) for x in patterns]
        bad = [x["n"] - g for x, g in zip(patterns, good)]

        def rate(rule: str, texts: list[float], expected: float) -> float:
            """Share of bad votes among a rule's votes on ``texts``, as if one more had voted as expected."""
            votes = sum(n for x, n in zip(patterns, texts) if x[rule])
            return (sum(n for x, n in zip(patterns, texts) if x[rule] == -1) + expected) / (votes + 1)

        model = VoteModel(
            min(0.99, max(0.01, sum(good) / total)),
            {r: min(MAX_FALSE_ALARMS, rate(r, good, MAX_FALSE_ALARMS)) for r in RULES},
            {r: min(0.99, max(2 * MAX_FALSE_ALARMS, rate(r, bad, 0.3))) for r in RULES},
        )
    return model


def judged(measures: DataFrame, model: VoteModel, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (the posterior) and ``kept`` to measured texts.

    Texts of under ten words, or with over a fifth of their words in repeated
    windows, fail outright; the others are kept from ``threshold`` on.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for rule, vote in zip(RULES, _votes()):
        evidence = _evidence(model, rule)
        odds = odds + F.when(vote == 1, evidence[1]).when(vote == -1, evidence[-1]).otherwise(0.0)
    return measures.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Measures, learned quality and verdict for every document of the corpus."""
    measures = stored(measured(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select(F.col("row.doc_id").alias("doc_id"), *MEASURES), "measures")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judged(measures, fit(measures)).select(*columns)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns as they were."""
    measures = stored(measured(docs), "measures")
    return judged(measures, fit(measures)).where("kept").select("row.*")
