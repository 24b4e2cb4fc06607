"""Landing rows made up for the tests."""

from pyspark.sql import functions as F

from keyfold.schemas import ENVELOPE


def envelope_rows(spark, rows, topic="t"):
    """Landing rows from (key, value, partition, offset, timestamp-micros) tuples."""
    df = spark.createDataFrame(
        [(k, v, topic, p, o, ts, 0) for k, v, p, o, ts in rows],
        "key binary, value binary, topic string, partition int, offset bigint, ts bigint, timestampType int",
    )
    return df.select("key", "value", "topic", "partition", "offset", F.timestamp_micros("ts").alias("timestamp"), "timestampType").select(
        *[f.name for f in ENVELOPE]
    )
