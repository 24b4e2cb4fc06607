"""keyfold: enrich and count keyed event feeds with Spark.

Keyed records land as message-log envelopes (key, value, topic, partition,
offset, timestamp).  The library decodes JSON payloads, turns changelogs into
tables, joins every event to the reference value that held at its moment,
keeps running counts per key and publishes them, in batch and in Structured
Streaming with state kept under names the user chooses.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
