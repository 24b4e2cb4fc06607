"""Decoding and encoding of the delivery booking payload.

The payload is a JSON object with five optional fields.  Decoding is lenient
where the producer's JSON library is (single quotes, unquoted field names,
unknown fields, a repeated field whose last value wins, text after the object)
and strict about types: ``numberOfTires`` must be a whole number in INT range,
given as a number or a numeric string.  A record that cannot be decoded is
marked with one reason so that jobs can fail, quarantine or report it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.text import utf8_text
from keyfold.schemas import DELIVERY_FIELDS

# Every field is read as text first so that numbers given as strings, and
# values of the wrong type, can be checked instead of silently nulled.
_RAW = T.StructType([T.StructField(f, T.StringType()) for f in DELIVERY_FIELDS] + [T.StructField("_corrupt", T.StringType())])

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
}

# Reasons a booking record is bad, in the order they are checked.
REASONS = ["null_value", "empty_value", "not_an_object", "malformed", "bad_tires"]

# A top-level JSON value that parses but is not an object: array, string,
# number or literal.
_NOT_OBJECT = r"^\s*(\[|\"|'|-?[0-9]|null\s*$|true\s*$|false\s*$)"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _tires(raw: Column) -> tuple[Column, Column]:
    """(integer value, ok flag) of a raw numberOfTires text."""
    # Nearly all numbers are written plainly; only the others take the slow way over decimals.
    number = raw.try_cast("int")
    plain = raw.isNotNull() & number.cast("string").eqNullSafe(raw)
    dec = raw.try_cast(T.DecimalType(38, 18))
    whole = dec.isNotNull() & (dec == F.floor(dec)) & dec.between(INT_MIN, INT_MAX)
    return F.when(plain, number).when(whole, dec.cast("int")), F.when(plain | raw.isNull(), True).otherwise(whole)


def parse_payload(value: Column | str) -> Column:
    """The payload's JSON parse: the five fields as raw text plus ``_corrupt``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(utf8_text(v), _RAW, _JSON_OPTIONS)


def bad_reason(value: Column | str, parsed: Column) -> Column:
    """Why a record is bad, null for a good one.

    Give ``parsed`` as a column computed in an earlier projection so that the
    JSON is parsed once per record, not once per use.
    """
    v = F.col(value) if isinstance(value, str) else value
    _, tires_ok = _tires(parsed["numberOfTires"])
    not_object = utf8_text(v).rlike(_NOT_OBJECT)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.octet_length(v) == 0, F.lit("empty_value"))
        .when(
            parsed.isNull() | parsed["_corrupt"].isNotNull(),
            F.when(not_object, F.lit("not_an_object")).otherwise(F.lit("malformed")),
        )
        .when(~tires_ok, F.lit("bad_tires"))
    )


def delivery_from_parse(parsed: Column, reason: Column) -> Column:
    """The decoded struct (see :func:`decode_delivery`) from a parse column and its outcome."""
    tires, _ = _tires(parsed["numberOfTires"])
    good = reason.isNull()
    return F.struct(
        F.when(good, parsed["deliveryId"]).alias("deliveryId"),
        F.when(good, parsed["truckId"]).alias("truckId"),
        F.when(good, tires).alias("numberOfTires"),
        F.when(good, parsed["destination"]).alias("destination"),
        F.when(good, parsed["item"]).alias("item"),
        (~good).alias("corrupt"),
        reason.alias("reason"),
    )


def decode_delivery(value: Column | str) -> Column:
    """Decode payload bytes into a struct of the five fields plus outcome.

    The struct has ``deliveryId, truckId, numberOfTires, destination, item``,
    ``corrupt`` (true for a bad record, whose five fields are then null) and
    ``reason`` (null for a good record, else one of :data:`REASONS`).  In a
    DataFrame pipeline prefer :func:`decode_payloads`, which parses once.
    """
    parsed = parse_payload(value)
    return delivery_from_parse(parsed, bad_reason(value, parsed))


def decode_payloads(df: DataFrame, value: str = "value", out: str = "d") -> DataFrame:
    """Add the decoded struct ``out`` for the payload column ``value``.

    The parse sits in a one-element ``explode``: a filter on the decoded
    fields (good or bad records) cannot be pushed below that node, so the
    optimizer cannot copy the JSON parse into the filter and run it twice.
    The outcome sits in another, or each use of a field would judge the record anew.
    """
    parsed = df.withColumn("_parsed", F.explode(F.array(parse_payload(value))))
    judged = parsed.withColumn("_reason", F.explode(F.array(bad_reason(value, F.col("_parsed")))))
    return judged.withColumn(out, delivery_from_parse(F.col("_parsed"), F.col("_reason"))).drop("_parsed", "_reason")


def encode_delivery(fields: Column) -> Column:
    """The payload JSON of a delivery struct; null fields are left out."""
    return F.to_json(fields)


def payload_field_names(value: Column | str) -> Column:
    """Distinct top-level field names of a payload that decodes as an object."""
    v = F.col(value) if isinstance(value, str) else value
    text = utf8_text(v)
    as_map = F.from_json(
        text,
        T.MapType(T.StringType(), T.StringType()),
        {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"},
    )
    return F.array_distinct(F.map_keys(as_map))
