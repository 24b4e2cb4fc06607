"""Mixing sources to target weights by temperature, laid out as blocks within a token budget."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.quality import SPACES
from keyfold.session import stored

#: Exponents tried in one pass over the sources: 31 inner points make five halvings of the range.
POINTS = 31

#: Each source is permuted in this many parts, so that no task holds a whole source.
PARTS = 4096


def temperature(sources: DataFrame, budget: int, entropy: float, max_repeats: float, halvings: int = 25) -> float:
    """The exponent in [0, 1] that flattens the shares of ``sources`` as far as allowed.

    ``sources`` has one row for each source with its number of ``tokens``.
    Weights are shares to the power of the exponent, normalised.  The exponent is
    the smallest at which their entropy is at most ``entropy`` times that of
    equal weights and no source is read more than ``max_repeats`` times within
    ``budget`` tokens; it is 1 (the natural shares) where even these exceed a
    limit.
    """
    total, number = sources.agg(F.sum("tokens"), F.count("*")).first()
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def too_flat(exponents: list[float]) -> int:
        """How many of the exponents, which rise, break a limit."""
        e = F.col("e")
        sums = [F.sum(F.pow(share, e)).alias("norm"), F.sum(F.pow(share, e) * F.log(share)).alias("logs"), F.max(F.pow(share, e - 1)).alias("most")]
        found = sources.select("tokens", F.explode(F.array(*map(F.lit, exponents))).alias("e")).groupBy("e").agg(*sums).collect()
        spread = lambda x: math.log(x["norm"]) - x["e"] * x["logs"] / x["norm"]
        return sum(spread(x) > entropy * math.log(number) + 1e-9 or budget / total * x["most"] / x["norm"] > max_repeats + 1e-9 for x in found)

    low, high = 0.0, 1.0
    if not too_flat([low]):
        return low
    for _ in range(math.ceil(halvings / 5)):
        step = (high - low) / (POINTS + 1)
        flat = too_flat([low + step * (i + 1) for i in range(POINTS)])
        low, high = low + step * flat, low + step * (flat + 1)
    return high


def mixed(
    docs: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    budget: int | None = None,
    entropy: float = 0.95,
    max_repeats: float = 4.0,
    block_tokens: int = 1 << 20,
    seed: int = 42,
) -> DataFrame:
    """The order in which training reads the documents, as ``block`` and ``slot``.

    A document counts its words and one end as tokens.  Sources get the weights
    of :func:`temperature` and a quota of ``budget`` tokens (by default as many
    as there are).  A source with a quota above its size is read again in new
    orders (``copy`` 0, 1, ...); one with less is cut after the document that
    fills its quota.  Every block takes its share from every source, so any run
    of whole blocks keeps the weights.

    Returns ``id``, ``source``, ``copy``, ``n_tokens``, ``weight``, ``block``,
    ``slot`` (gapless from 0 in its block) and ``text_hash``, which tells rows with
    the same id, or none, apart.  A null source is a source of its own; null and
    empty texts count one token; rows that repeat an id are rows like any others.
    """
    spaced = F.coalesce(F.col(text_col), F.lit(""))
    for space in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.size(F.array_remove(F.split(spaced, " "), ""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), (words + 1).cast("long").alias("n_tokens"), F.xxhash64(text_col).alias("text_hash"))
    rows = stored(rows, "sizes")
    sources = stored(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "sources")
    budget = budget or sources.agg(F.sum("tokens")).first()[0] or 0
    exponent = temperature(sources, budget, entropy, max_repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    quotas = sources.withColumn("weight", power / F.lit(norm)).withColumn("quota", F.round(F.col("weight") * budget).cast("long"))

    joined = rows.join(quotas.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    copies = joined.withColumn("copy", F.explode(F.sequence(F.lit(0), F.expr("cast((quota - 1) div tokens as int)")))).where("quota > 0")
    dealt = copies.withColumn("order", F.xxhash64(F.lit(seed), "id", "text_hash", "copy")).withColumn("part", F.pmod("order", F.lit(PARTS)))

    # Tokens before each document in its source: whole copies, earlier parts, earlier rows of its part.
    part = ["source", "copy", "part"]
    earlier = Window.partitionBy("source", "copy").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(*part).agg(F.sum("n_tokens").alias("in_part")).withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
    marks = carried.select(*part, F.lit(None).cast(dealt.schema["id"].dataType).alias("id"), F.col("before").alias("n_tokens"), F.lit(True).alias("mark"))
    inside = Window.partitionBy(*part).orderBy(F.col("mark").desc(), "order", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    placed = placed.withColumn("start", F.sum("n_tokens").over(inside)).where("not mark")
    placed = placed.withColumn("start", F.col("start") + F.col("copy") * F.col("tokens")).where("start < quota")

    block = F.floor(F.col("start") / (F.col("weight") * block_tokens)).cast("long")
    slot = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "order"), "id", "copy")) - 1
    return placed.withColumn("block", block).withColumn("slot", slot.cast("long")).select("id", "source", "copy", "n_tokens", "weight", "block", "slot", "text_hash")


def training_mixture(spark, sf_dir: str) -> DataFrame:
    """Reading order of the corpus with its sources evened out."""
    return mixed(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mixture reads them, with their columns as they were.

    Rows that repeat source, id and text are read equally often.
    """
    times = mixed(docs).groupBy("id", F.col("source").alias("name"), "text_hash").agg((F.max("copy") + 1).alias("times"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("hash"))
    read = rows.join(times, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("name")) & (F.col("hash") == F.col("text_hash")))
    return read.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
