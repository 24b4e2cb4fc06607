"""Streaming jobs over landing folders that grow by files.

Each job takes a streaming DataFrame of envelope rows (see
:func:`keyfold.sources.landing.read_landing_stream`), runs under a
:class:`~keyfold.streaming.naming.NamedQuery` and publishes to a topic folder
or a table.  Runs use ``availableNow`` triggers: everything that has landed
is processed in bounded micro-batches, then the query stops, and the next
run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from keyfold.functions.payload import decode_payloads
from keyfold.functions.text import utf8_bytes, utf8_text
from keyfold.functions.wire import long_to_be8
from keyfold.schemas import BOOKING_TOPIC, ITEM_REF_TOPIC
from keyfold.sources.landing import RECORD_ID, text_records
from keyfold.sources.topics import publish
from keyfold.streaming.naming import NamedQuery, use_rocksdb_state
from keyfold.streaming.packed import pack, unpack
from keyfold.streaming.processors import BAD, CHANGE, COUNT_SCHEMA, DELIVERY, MATCH_SCHEMA, PARTIAL_SCHEMA, AsOfLookup, ItemCounter, LookupCounts, summed
from keyfold.streaming.seen import BLOCK, unseen
from keyfold.streaming.sinks import keyed_sink


#: The step that recognises records landed again, as :meth:`NamedQuery.hold` takes it.
UNIQUE = ("unique", "LANDED_RECORDS", f"{','.join(RECORD_ID)} in blocks of {BLOCK}")


def run_named(writer, named: NamedQuery, spark: SparkSession) -> StreamingQuery:
    """Process all that has landed under the query's checkpoint, then stop."""
    named.check_and_record(spark)
    q = writer.option("checkpointLocation", named.checkpoint).queryName(named.name).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def scan_records_stream(spark: SparkSession, landing: DataFrame, table_dir: str, named: NamedQuery) -> StreamingQuery:
    """Append each landed record once, as UTF-8 text, to a table.

    Copies are recognised by (topic, partition, offset) across micro-batches.
    """
    use_rocksdb_state(spark)
    (seen_store,) = named.hold(UNIQUE)
    recs = unseen(text_records(landing), seen_store)
    return run_named(recs.writeStream.format("parquet").option("path", table_dir).outputMode("append"), named, spark)


def _count_records(batch: DataFrame, key: str) -> DataFrame:
    return batch.select(utf8_bytes(key).alias("key"), long_to_be8("count").alias("value"))


def click_totals_stream(
    spark: SparkSession,
    landing: DataFrame,
    topic_dir: str,
    named: NamedQuery,
    pre_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Running click totals per link key, each changed total published per micro-batch.

    Copies count once (state keyed by record id), producer retries again;
    null keys and values are dropped.  ``pre_filter`` is a stateless step
    before the count, which a restart may add without losing the totals.
    """
    use_rocksdb_state(spark)
    named.hold(("unique", "LANDED_RECORDS", ",".join(RECORD_ID)), ("count", "CLICK_TOTALS", "link_id"))
    recs = landing.dropDuplicates(RECORD_ID)
    recs = recs.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    if pre_filter is not None:
        recs = pre_filter(recs)
    totals = recs.groupBy(utf8_text("key").alias("link_id")).count()
    sink = keyed_sink(topic_dir, lambda b: _count_records(b, "link_id"))
    return run_named(totals.writeStream.outputMode("update").foreachBatch(sink), named, spark)


def latest_by_key_stream(spark: SparkSession, landing: DataFrame, topic_dir: str, named: NamedQuery) -> StreamingQuery:
    """Maintain the current reference table and publish its updates and deletes.

    Per key the highest-offset change wins; a published null value is a
    delete.  Copies cannot change a maximum.
    """
    use_rocksdb_state(spark)
    named.hold(("table", "LATEST_BY_KEY", "delivery_id"))
    ch = landing.select(utf8_text("key").alias("delivery_id"), utf8_text("value").alias("item"), "partition", "offset", "timestamp")
    table = ch.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(
        F.max(F.struct("offset", "partition", "item", "timestamp")).alias("w")
    )

    def records(b: DataFrame) -> DataFrame:
        return b.select(
            utf8_bytes("delivery_id").alias("key"),
            utf8_bytes("w.item").alias("value"),
            F.col("w.offset").alias("offset"),
            F.col("w.timestamp").alias("timestamp"),
        )

    return run_named(table.writeStream.outputMode("update").foreachBatch(keyed_sink(topic_dir, records)), named, spark)


#: Tasks that one busy delivery id is spread over, unless a job says otherwise.
PARTS = 16

#: Groups of delivery ids that share an entry of the lookup store.  A micro-batch reads and writes the entries of the groups it meets.
SLOTS = 256


class Spread(NamedTuple):
    """Delivery ids with a large share of all deliveries, each dealt over ``parts`` sub-keys.

    Every sub-key gets all reference changes of its id, so a delivery finds
    its item in any of them.  The stores depend on the ids: a job that goes on with
    others is refused, and has to be moved (see :func:`keyfold.streaming.state.seeds`).
    """

    ids: tuple[str, ...] = ()
    parts: int = PARTS

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their sub-key ``part``; changes of busy ids once for each."""
        busy = F.col("_k").isin(*self.ids) if self.ids else F.lit(False)
        part = F.pmod(F.xxhash64("partition", "offset"), F.lit(self.parts)).cast("int")
        every = F.sequence(F.lit(0), F.lit(self.parts - 1))
        one = F.when(busy | (F.col("kind") == BAD), part).otherwise(0)
        return rows.withColumn("part", F.explode(F.when(busy & (F.col("kind") == CHANGE), every).otherwise(F.array(one))))

    def seeded(self, refs: DataFrame) -> DataFrame:
        """The entries of a lookup store for every sub-key."""
        busy = F.col("_k").isin(*self.ids) if self.ids else F.lit(False)
        part = F.explode(F.sequence(F.lit(0), F.when(busy, self.parts - 1).otherwise(0))).alias("part")
        return refs.withColumnRenamed("delivery_id", "_k").select("_k", part, "offset", "partition", "item")

    @staticmethod
    def grouped(rows: DataFrame) -> DataFrame:
        """``rows`` with the group of sub-keys that they belong to, as ``slot``."""
        return rows.withColumn("slot", F.pmod(F.xxhash64("_k", "part"), F.lit(SLOTS)).cast("int"))

    def named(self, key: str) -> str:
        key = f"{key} in {SLOTS} groups"
        return f"{key}, {self.parts} parts of {', '.join(sorted(self.ids))}" if self.ids else key


def lookup_rows(
    landing: DataFrame, pre_filter: Callable[[DataFrame], DataFrame] | None = None, stop_on_bad: bool = False, value: str | None = None, more: Sequence[str] = ()
) -> DataFrame:
    """Both topics as rows of the lookup: reference changes, deliveries and bad payloads.

    The delivery id is in ``_k``; deliveries without one are left out, and so are changes
    without a key.  ``value`` names a payload field to hand on as text, ``more`` names others that
    become columns of their own.  Each payload is decoded once.  With ``stop_on_bad`` a bad one fails the query.
    """
    src = pre_filter(landing) if pre_filter is not None else landing
    place = [*RECORD_ID, "timestamp"]
    book = decode_payloads(src.where(F.col("topic") == BOOKING_TOPIC).select(*place, "value"))
    bad = F.col("d.corrupt")
    if stop_on_bad:
        where = F.format_string("bad booking payload at partition %d, offset %d: %s", "partition", "offset", "d.reason")
        bad = F.when(bad, F.raise_error(where).cast("boolean")).otherwise(False)
    text = lambda column: F.lit(None).cast("string") if column is None else F.col(column).cast("string")
    book = book.withColumn("kind", F.when(bad, BAD).otherwise(DELIVERY)).where((F.col("kind") == BAD) | F.col("d.deliveryId").isNotNull())
    book = book.select(
        *place,
        F.col("d.deliveryId").alias("_k"),
        "kind",
        text(value and f"d.{value}").alias("value"),
        F.when(F.col("kind") == BAD, utf8_text("value")).alias("raw_value"),
        F.col("d.reason").alias("reason"),
        *(F.col(f"d.{name}").alias(name) for name in more),
    )
    refs = src.where((F.col("topic") == ITEM_REF_TOPIC) & F.col("key").isNotNull())
    refs = refs.select(*place, utf8_text("key").alias("_k"), F.lit(CHANGE).alias("kind"), utf8_text("value").alias("value"), text(None).alias("raw_value"), text(None).alias("reason"))
    return book.unionByName(refs, allowMissingColumns=True)


def stateful(rows: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str, initial: DataFrame | None = None) -> DataFrame:
    seeds = {} if initial is None else {"initialState": initial.groupBy(*keys)}
    return rows.groupBy(*keys).transformWithState(processor, outputStructType=schema, outputMode="Append", timeMode="None", **seeds)


def deliveries_per_item_stream(
    spark: SparkSession,
    landing: DataFrame,
    topic_dir: str,
    named: NamedQuery,
    *,
    lookup_store: str | None = None,
    count_store: str | None = None,
    count_key: str = "item",
    busy_ids: Sequence[str] = (),
    quarantine_dir: str | None = None,
    stop_on_bad: bool = False,
    pre_filter: Callable[[DataFrame], DataFrame] | None = None,
    initial_seen: DataFrame | None = None,
    initial_refs: DataFrame | None = None,
    initial_counts: DataFrame | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """The whole job as a stream: look up, count per item, publish changed counts.

    ``landing`` carries both topics.  A record counts once, also when a later file holds
    it again.  Both stores have the given names; each
    micro-batch publishes the new count of every item whose count changed,
    with the UTF-8 item as key and the count as 8-byte big-endian value.
    ``count_key`` names a payload field to count matched deliveries by instead of the item.
    ``busy_ids`` are delivery ids to spread over many tasks (see :class:`Spread`).

    Bad booking payloads are set aside in ``quarantine_dir`` (``topic_dir`` with
    ``_quarantine`` added if not given), by the same micro-batch as the counts.  With
    ``stop_on_bad`` the first one fails the job before its micro-batch is published; a
    later run without it resumes there.

    The ``initial_`` tables (see :func:`keyfold.streaming.state.seeds`) hold the state of a
    job that this one continues under new names.
    """
    use_rocksdb_state(spark)
    spread, by_value = Spread(tuple(busy_ids)), count_key != "item"
    seen_store, lookup_store, count_store = named.hold(UNIQUE, ("lookup", lookup_store, spread.named("deliveryId")), ("count", count_store, count_key))
    rows = unseen(lookup_rows(landing, pre_filter, stop_on_bad, count_key if by_value else None), seen_store, initial_seen)
    # In the order of their groups, so that each is packed into few rows.
    refs = None if initial_refs is None else pack(spread.grouped(spread.seeded(initial_refs)).repartition("slot").sortWithinPartitions("slot"), ["slot"])
    found = stateful(pack(spread.grouped(spread.dealt(rows)), ["slot"]), ["slot"], LookupCounts(lookup_store, by_value), "rows binary", refs)
    partial = unpack(found, PARTIAL_SCHEMA, summed)
    # Bad payloads have no item; their numbers keep them from meeting in one task.
    part = F.when(F.col("reason").isNotNull(), F.pmod("offset", F.lit(PARTS))).otherwise(0).cast("int")
    seed_counts = None if initial_counts is None else initial_counts.withColumn("part", F.lit(0))
    counts = stateful(partial.where(F.col("item").isNotNull() | F.col("reason").isNotNull()).withColumn("part", part), ["item", "part"], ItemCounter(count_store), COUNT_SCHEMA, seed_counts)
    aside = quarantine_dir or f"{topic_dir}_quarantine"

    def split(batch: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch's counts and set its bad payloads aside; a replay overwrites both."""
        batch = batch.persist()
        try:
            publish(batch.where(F.col("reason").isNotNull()).drop("item", "count"), aside, batch_id)
            publish(_count_records(batch.where(F.col("reason").isNull()), "item"), topic_dir, batch_id)
        finally:
            batch.unpersist()
        if after_write is not None:
            after_write(batch_id)

    return run_named(counts.writeStream.outputMode("append").foreachBatch(split), named, spark)


def join_asof_stream(
    spark: SparkSession, landing: DataFrame, table_dir: str, named: NamedQuery, *, lookup_store: str | None = None, busy_ids: Sequence[str] = ()
) -> StreamingQuery:
    """Append every matched delivery once to a table (the stream-table join alone)."""
    use_rocksdb_state(spark)
    spread = Spread(tuple(busy_ids))
    seen_store, lookup_store = named.hold(UNIQUE, ("lookup", lookup_store, spread.named("deliveryId")))
    rows = unseen(lookup_rows(landing).where(F.col("kind") != BAD), seen_store)
    matched = unpack(stateful(pack(spread.grouped(spread.dealt(rows)), ["slot"]), ["slot"], AsOfLookup(lookup_store), "rows binary"), MATCH_SCHEMA)
    return run_named(matched.writeStream.format("parquet").option("path", table_dir).outputMode("append"), named, spark)


__all__ = [
    "Spread",
    "click_totals_stream",
    "deliveries_per_item_stream",
    "join_asof_stream",
    "latest_by_key_stream",
    "scan_records_stream",
]
