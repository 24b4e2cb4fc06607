"""Landings of message-log topics: files in the envelope layout.

A landing is a Parquet folder with one row per landed record.  The ingest may
land a record twice; copies share ``(topic, partition, offset)`` and are
identical, so a record is identified by that triple.  Producer retries repeat
key and value under a new offset and are separate records.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import utf8_text
from keyfold.schemas import ENVELOPE

RECORD_ID = ["topic", "partition", "offset"]


def landing_path(root: str, name: str) -> str:
    """Path of the landing (or shared table) ``name`` inside folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing with the declared envelope schema (nothing inferred)."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a landing folder as a stream; new files become new micro-batches.

    ``files_per_batch`` bounds each micro-batch, which bounds the rows a hot key
    brings into one stateful call.
    """
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def unique_records(df: DataFrame, *cols: str | Column, record_id: list[str] | None = None) -> DataFrame:
    """Each landed record once, keeping ``cols`` (all columns if none given).

    Columns are projected before the de-duplication so that the shuffle only
    carries what the caller needs.
    """
    rid = record_id or RECORD_ID
    if cols:
        keep = list(dict.fromkeys([*rid, *[c for c in cols]])) if all(isinstance(c, str) for c in cols) else [*rid, *cols]
        df = df.select(*keep)
    return df.dropDuplicates(rid)


def text_records(df: DataFrame) -> DataFrame:
    """Envelope with key and value decoded as UTF-8 text (U+FFFD for bad bytes)."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )
