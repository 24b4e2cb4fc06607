"""Preference pairs of conversations as one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: The role whose turns a model is trained on.
TRAINED_ROLE = "assistant"


def _render(turn: Column) -> Column:
    # A marker inside a text would read as a turn of its own, so it is broken up.
    plain = lambda text: F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(START), plain(turn["role"]), F.lit("\n"), plain(turn["text"]), F.lit(f"{END}\n"))


def _mask(turns: Column) -> Column:
    """Character spans of the trained texts (with their end marker) in the rendered turns."""

    def add(done: Column, turn: Column) -> Column:
        role = F.length(_render(F.struct(turn["role"].alias("role"), F.lit("").alias("text")))) - len(f"{END}\n")
        end = done["at"] + F.length(_render(turn))
        span = F.struct((done["at"] + role).alias("start"), (end - 1).alias("end"))
        trained = F.coalesce(turn["role"] == TRAINED_ROLE, F.lit(False))
        return F.struct(end.alias("at"), F.when(trained, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    return F.aggregate(turns, begin, add, lambda done: done["spans"])


def preference_examples(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two conversations by ``prompt`` and a completion with its mask for each.

    ``chosen`` and ``rejected`` are arrays of turns (structs of ``role`` and
    ``text``).  The turns that both begin with are rendered once, as ``prompt``;
    what follows becomes ``chosen_completion`` and ``rejected_completion``.
    ``chosen_mask`` and ``rejected_mask`` hold the character spans ``[start, end)``
    of the assistant's texts in them, the only ones to compute a loss on.

    Other columns stay; those with the name of a result are replaced.  A null
    conversation is an empty one, a null turn or text an empty text.  Equal
    conversations have two empty completions and ``prompt_turns`` equal to their
    length.  Markers that stand in a text are broken up and stay readable.
    """
    nothing = F.expr("cast(array() as array<struct<role:string,text:string>>)")
    turns = lambda name: F.coalesce(F.transform(F.col("row")[name], lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text"))), nothing)
    rows = pairs.select(F.struct("*").alias("row")).select("row", turns(chosen).alias("good"), turns(rejected).alias("bad"))
    both = F.least(F.size("good"), F.size("bad"))
    differs = F.array_position(F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    rows = rows.withColumn("prompt_turns", F.when(differs > 0, differs.cast("int") - 1).otherwise(both))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))
    rows = rows.select("row", "prompt_turns", F.slice("good", F.lit(1), F.col("prompt_turns")).alias("shared"), rest("good").alias("good"), rest("bad").alias("bad"))
    render = lambda name: F.array_join(F.transform(name, _render), "")
    made = {
        "prompt_turns": F.col("prompt_turns"),
        "prompt": render("shared"),
        "chosen_completion": render("good"),
        "chosen_mask": _mask(F.col("good")),
        "rejected_completion": render("bad"),
        "rejected_mask": _mask(F.col("bad")),
    }
    kept = [F.col("row")[c].alias(c) for c in pairs.columns if c.lower() not in {*made, chosen.lower(), rejected.lower()}]
    return rows.select(*kept, *(x.alias(name) for name, x in made.items()))
