"""Jobs over the booking landing: scan, decode, quarantine and profile payloads.

Every job takes the folder holding the landings (``<root>/<name>.parquet``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.payload import decode_payloads, encode_delivery, payload_field_names
from keyfold.functions.text import utf8_text
from keyfold.operators.counts import count_by
from keyfold.operators.records import decode_bookings, delivery_struct, good, rekey as rekey_records
from keyfold.schemas import DELIVERY_FIELDS
from keyfold.session import run_dir, stored
from keyfold.sources.landing import landing_path, read_landing, text_records, unique_records


def bookings(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, landing_path(root, "booking_feed"))


def scan_records(spark: SparkSession, root: str) -> DataFrame:
    """The booking landing as UTF-8 text records, each landed record once."""
    return text_records(unique_records(bookings(spark, root), "timestamp", "key", "value"))


def decode_json(spark: SparkSession, root: str) -> DataFrame:
    """Booking payloads decoded into typed delivery rows; bad records marked."""
    return decode_bookings(bookings(spark, root)).drop("reason")


def split_bookings(spark: SparkSession, root: str, out_dir: str | None = None, fields: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Write decoded deliveries and the quarantine of bad records; read both back.

    The landing is decoded in one pass and written once, partitioned by outcome.
    Deliveries carry only the payload ``fields`` asked for and may hold a record
    landed twice, which the as-of join drops; the quarantine holds each record once.
    """
    out_dir = out_dir or run_dir(spark, "split_bookings")
    decoded = decode_payloads(bookings(spark, root).select("partition", "offset", "timestamp", "value"))
    bad = F.col("d.corrupt")
    both = decoded.select(
        "partition",
        "offset",
        "timestamp",
        *(F.col(f"d.{f}").alias(f) for f in fields),
        "d.reason",
        F.when(bad, utf8_text("value")).alias("raw_value"),
        F.when(bad, "bad").otherwise("good").alias("outcome"),
    )
    path = os.path.join(out_dir, "bookings_decoded")
    both.write.mode("overwrite").partitionBy("outcome").parquet(path)
    table = spark.read.schema(both.schema).parquet(path)
    deliveries = table.where(F.col("outcome") == "good").select("partition", "offset", "timestamp", *fields)
    quarantined = table.where(F.col("outcome") == "bad").select("partition", "offset", "timestamp", "raw_value", "reason")
    return deliveries, quarantined.dropDuplicates(["partition", "offset"])


def decode_json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad booking records with the reason they could not be decoded."""
    _, bad = split_bookings(spark, root)
    return bad


def payload_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per decoding outcome, with the first timestamp of each."""
    d = decode_bookings(bookings(spark, root))
    outcome = F.coalesce(F.col("reason"), F.when(F.col("deliveryId").isNull(), "ok_null_id").otherwise("ok"))
    return d.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts"))


def unknown_payload_fields(spark: SparkSession, root: str, known: list[str] | None = None) -> DataFrame:
    """Top-level payload field names the delivery schema does not know.

    Counts, per name, the good records that contain it at least once.
    """
    known = known or DELIVERY_FIELDS
    src = unique_records(bookings(spark, root), "value")
    d = decode_payloads(src).select(F.col("d.corrupt").alias("corrupt"), payload_field_names("value").alias("names"))
    names = d.where(~F.col("corrupt")).select(F.explode("names").alias("field_name"))
    return count_by(names.where(~F.col("field_name").isin(known)), "field_name", "field_name").withColumnRenamed("count", "records")


def rekey(spark: SparkSession, root: str) -> DataFrame:
    """Good records keyed by their payload deliveryId; the producer key is dropped."""
    d = good(decode_bookings(bookings(spark, root)))
    return rekey_records(d).select("partition", "offset", "timestamp", "new_key", "truckId", "numberOfTires", "destination", "item")


def encode_json(spark: SparkSession, root: str) -> DataFrame:
    """Good records encoded back into payload JSON, null fields left out."""
    d = good(decode_bookings(bookings(spark, root)))
    return d.select("partition", "offset", encode_delivery(delivery_struct()).alias("json"))


def count_by_field(spark: SparkSession, root: str, field: str = "destination") -> DataFrame:
    """Good records counted per value of a payload field, null values dropped."""
    d = good(decode_bookings(bookings(spark, root)))
    return count_by(d, field, field)


def hot_delivery_ids(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` delivery ids by booking records, with their share of all."""
    d = decode_payloads(bookings(spark, root).select("partition", "offset", "value"))
    # Copies of a record are told by its place and id, so no payload has to be moved.
    ids = d.where(~F.col("d.corrupt")).select("partition", "offset", "d.deliveryId").distinct()
    per_id = stored(count_by(ids, "deliveryId", "deliveryId").withColumnRenamed("count", "records"), "records_per_id")
    total = per_id.agg(F.sum("records")).scalar()
    # A top-k: each task keeps its best ``top`` rows, so only those are merged.
    top_ids = per_id.orderBy(F.col("records").desc(), F.col("deliveryId").asc()).limit(top)
    ranked = top_ids.withColumn("rank", F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("deliveryId").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "deliveryId", "records", (F.col("records") / total).alias("share"))


def producer_retries(spark: SparkSession, root: str) -> DataFrame:
    """Groups of records with equal key, value and timestamp under several offsets."""
    src = unique_records(bookings(spark, root), "key", "value", "timestamp")
    # Grouping treats null as equal to null, as the check requires.
    g = src.groupBy("key", "value", "timestamp").agg(F.count(F.lit(1)).alias("records"))
    return g.where(F.col("records") >= 2)
