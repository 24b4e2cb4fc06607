"""Record-level operators: decode and re-key records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.payload import decode_payloads
from keyfold.schemas import DELIVERY_FIELDS
from keyfold.sources.landing import RECORD_ID


def decode_bookings(landing: DataFrame, *, unique: bool = True) -> DataFrame:
    """Booking records with their payload decoded.

    Returns ``partition, offset, timestamp``, the five payload fields,
    ``corrupt`` and ``reason``.  With ``unique`` each landed record appears
    once.  Payloads are decoded first, so only the fields that a job uses cross
    the shuffle, never the raw payload.
    """
    decoded = decode_payloads(landing.select(*RECORD_ID, "timestamp", "value")).select(*RECORD_ID, "timestamp", "d.*")
    return (decoded.dropDuplicates(RECORD_ID) if unique else decoded).drop("topic")


def good(decoded: DataFrame) -> DataFrame:
    """Records that decoded; bad ones go to quarantine instead."""
    return decoded.where(~F.col("corrupt")).drop("corrupt", "reason")


def rekey(deliveries: DataFrame, key_field: str = "deliveryId", new_key: str = "new_key") -> DataFrame:
    """Key each record by a payload field, discarding the producer key."""
    return deliveries.withColumnRenamed(key_field, new_key)


def delivery_struct(item: Column | None = None) -> Column:
    """The payload struct of a delivery row, optionally with another item."""
    cols = [F.col(f) for f in DELIVERY_FIELDS[:-1]]
    cols.append((item if item is not None else F.col("item")).alias("item"))
    return F.struct(*cols)
