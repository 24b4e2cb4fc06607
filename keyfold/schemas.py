"""Declared schemas of the landings, the delivery payload and the outputs."""

from pyspark.sql import types as T

# Column layout of a message-log landing, as Spark's Kafka source reads it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A landing of corrected payloads: each names the record whose payload it replaces.
FIX_ENVELOPE = T.StructType(
    [
        *ENVELOPE.fields,
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
    ]
)

# The delivery booking payload: five nullable fields.
DELIVERY_FIELDS = ["deliveryId", "truckId", "numberOfTires", "destination", "item"]

DELIVERY = T.StructType(
    [
        T.StructField("deliveryId", T.StringType()),
        T.StructField("truckId", T.StringType()),
        T.StructField("numberOfTires", T.IntegerType()),
        T.StructField("destination", T.StringType()),
        T.StructField("item", T.StringType()),
    ]
)

# Topic names of the delivery job.
BOOKING_TOPIC = "delivery_booked_topic"
ITEM_REF_TOPIC = "item_ref_topic"
COUNT_TOPIC = "delivery_booked_by_item_topic"

# Store names the job gives its state, and the generated names an older
# deployment without explicit names left in its changelog topics.
ITEM_REF_STORE = "ITEM_REF_STORE"
ITEM_COUNT_STORE = "ITEM_COUNT_STORE"
LEGACY_REF_SUFFIX = "KTABLE-SOURCE-STATE-STORE-0000000002-changelog"
LEGACY_COUNT_SUFFIX = "KSTREAM-AGGREGATE-STATE-STORE-0000000007-changelog"
