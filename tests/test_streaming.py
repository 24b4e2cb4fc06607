"""The streaming job on the hand-built timeline: micro-batches, restart, naming."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyfold.plans.deliveries import decode_count_records
from keyfold.schemas import BOOKING_TOPIC
from keyfold.sources.landing import read_landing_stream
from keyfold.sources.topics import read_compacted
from keyfold.streaming import jobs
from keyfold.streaming.naming import NamedQuery, NamingError
from keyfold.streaming.seen import add_offsets
from landing_rows import envelope_rows
from test_tables import timeline_landings

STORES = {"lookup_store": "ITEM_REF_STORE", "count_store": "ITEM_COUNT_STORE"}


def land(spark, folder, batch):
    books, refs = timeline_landings(spark, batch)
    rows = books.unionByName(refs)
    if batch == 2:
        books1, refs1 = timeline_landings(spark, 1)
        rows = rows.subtract(books1.unionByName(refs1))
    rows.coalesce(1).write.mode("append").parquet(folder)


def run(spark, landing, topic, named, **kw):
    stream = read_landing_stream(spark, landing, files_per_batch=1)
    jobs.deliveries_per_item_stream(spark, stream, topic, named, **STORES | kw)


def counts(spark, topic):
    return {r["item"]: r["count"] for r in decode_count_records(read_compacted(spark, topic)).collect()}


def test_unnamed_job_warns_and_runs_or_is_refused(spark, tmp_path):
    landing, topic, cps = str(tmp_path / "landing"), str(tmp_path / "topic"), str(tmp_path / "cp")
    land(spark, landing, 1)
    unnamed = {"lookup_store": None, "count_store": None}
    with pytest.raises(NamingError, match="query, store of lookup, store of count"):
        run(spark, landing, topic, NamedQuery(cps, "app", strict=True), **unnamed)
    assert not os.path.exists(topic)
    with pytest.warns(UserWarning, match="query, store of lookup, store of count"):
        run(spark, landing, topic, NamedQuery(cps, "app"), **unnamed)
    assert counts(spark, topic) == {"A": 1, "B": 2}


def test_bad_payload_stops_the_strict_job_and_is_set_aside_otherwise(spark, tmp_path):
    landing, topic, cps = str(tmp_path / "landing"), str(tmp_path / "topic"), str(tmp_path / "cp")
    named = NamedQuery(cps, "app", "deliveries")
    land(spark, landing, 1)
    # A truncated payload, made up for this test.
    envelope_rows(spark, [(None, b'{"deliveryId": "d1', 0, 900, 1)], BOOKING_TOPIC).write.mode("append").parquet(landing)
    with pytest.raises(StreamingQueryException, match="partition 0, offset 900"):
        jobs.deliveries_per_item_stream(spark, read_landing_stream(spark, landing), topic, named, **STORES, stop_on_bad=True)
    jobs.deliveries_per_item_stream(spark, read_landing_stream(spark, landing), topic, named, **STORES)
    assert counts(spark, topic) == {"A": 1, "B": 2}
    aside = spark.read.parquet(f"{topic}_quarantine").collect()
    assert [(r.offset, r.raw_value) for r in aside] == [(900, '{"deliveryId": "d1')]


def test_records_landed_again_count_once(spark, tmp_path):
    landing, topic, cps = str(tmp_path / "landing"), str(tmp_path / "topic"), str(tmp_path / "cp")
    named = NamedQuery(cps, "app", "again")
    land(spark, landing, 1)
    run(spark, landing, topic, named)
    before = counts(spark, topic)
    land(spark, landing, 1)
    run(spark, landing, topic, named)
    assert before and counts(spark, topic) == before


def test_busy_ids_are_dealt_over_parts(spark):
    rows = [("shuttle", jobs.DELIVERY, i) for i in range(100)] + [("shuttle", jobs.CHANGE, 100), ("d2", jobs.DELIVERY, 101), ("d2", jobs.CHANGE, 102)]
    table = spark.createDataFrame([(k, kind, 0, o) for k, kind, o in rows], "_k string, kind int, partition int, offset long")
    dealt = jobs.Spread(("shuttle",), 8).dealt(table).collect()
    parts = lambda key, kind: sorted(r.part for r in dealt if (r["_k"], r.kind) == (key, kind))
    assert len(parts("shuttle", jobs.DELIVERY)) == 100 and set(parts("shuttle", jobs.DELIVERY)) == set(range(8))
    assert parts("shuttle", jobs.CHANGE) == list(range(8))
    assert parts("d2", jobs.DELIVERY) == parts("d2", jobs.CHANGE) == [0]


_ROW = st.tuples(st.sampled_from("ab"), st.integers(0, 1), st.integers(0, 1), st.integers(0, 5), st.integers(0, 1), st.integers(0, 9), st.sampled_from(["A", "B", None]))


@given(st.lists(st.lists(st.integers(0, 40), min_size=1)))
def test_offset_ranges(batches):
    ranges, seen = np.zeros(0, np.int64), set()
    for batch in batches:
        offsets = np.array(sorted(set(batch)))
        new, ranges = add_offsets(ranges, offsets)
        assert offsets[new].tolist() == sorted(set(batch) - seen)
        seen |= set(batch)
    assert [i for a, b in ranges.reshape(-1, 2) for i in range(a, b)] == sorted(seen)
    assert (np.diff(ranges) > 0).all()  # ranges that touch are one


def test_a_feed_without_gaps_is_one_range():
    ranges = np.zeros(0, np.int64)
    for start in (0, 2000, 1000):
        _, ranges = add_offsets(ranges, np.arange(start, start + 1000))
    assert ranges.tolist() == [0, 3000]
