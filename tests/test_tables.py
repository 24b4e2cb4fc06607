"""Tables from changelogs, the as-of join and the bucketed running maximum."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from landing_rows import envelope_rows
from keyfold.operators.counts import count_by, running_counts
from keyfold.operators.prefix import prefix_max
from keyfold.operators.records import decode_bookings, good
from keyfold.operators.tables import changelog, join_as_of, latest_by_key, table_as_of, validity_intervals

S = 1_000_000  # one second in microseconds

# A made-up timeline: (batch, ts, side, id, item); every delivery's own payload
# item is "stale", which must never be counted.
TIMELINE = [
    (1, 10, "table", "d1", "A"),
    (1, 11, "table", "d2", "B"),
    (1, 20, "delivery", "d1", None),
    (1, 21, "delivery", "d3", None),
    (1, 22, "delivery", "d2", None),
    (1, 23, "delivery", "d2", None),
    (2, 30, "table", "d1", "B"),
    (2, 31, "delivery", "d1", None),
    (2, 32, "table", "d2", None),
    (2, 33, "delivery", "d2", None),
    (2, 34, "table", "d3", "A"),
    (2, 34, "delivery", "d3", None),
    (2, 35, "delivery", None, None),
]


def timeline_landings(spark, upto_batch=2):
    books, refs = [], []
    for i, (batch, ts, side, key, item) in enumerate(TIMELINE):
        if batch > upto_batch:
            continue
        if side == "table":
            refs.append((key.encode(), None if item is None else item.encode(), 0, i, ts * S))
        else:
            payload = {"item": "stale", "truckId": "t"}
            if key is not None:
                payload["deliveryId"] = key
            books.append((None, json.dumps(payload).encode(), 0, i, ts * S))
    return envelope_rows(spark, books, "delivery_booked_topic"), envelope_rows(spark, refs, "item_ref_topic")


def counts_of(df):
    return {r["item"]: r["count"] for r in df.collect()}


def test_timeline_as_of_join(spark):
    books, refs = timeline_landings(spark)
    dels = good(decode_bookings(books, unique=False))
    matched = join_as_of(dels, changelog(refs))
    assert counts_of(count_by(matched, "item", "item")) == {"A": 2, "B": 3}
    books1, refs1 = timeline_landings(spark, 1)
    m1 = join_as_of(good(decode_bookings(books1, unique=False)), changelog(refs1))
    assert counts_of(count_by(m1, "item", "item")) == {"A": 1, "B": 2}


def test_timeline_final_table_and_snapshot_difference(spark):
    _, refs = timeline_landings(spark)
    table = {r.delivery_id: r.item for r in latest_by_key(changelog(refs)).collect()}
    assert table == {"d1": "B", "d3": "A"}
    at = dt.datetime.fromtimestamp(31, tz=dt.timezone.utc)
    assert {r.delivery_id: r.item for r in table_as_of(changelog(refs), at).collect()} == {"d1": "B", "d2": "B"}


def test_landed_twice_counts_once(spark):
    books, refs = timeline_landings(spark)
    dels = good(decode_bookings(books.unionByName(books), unique=False))
    matched = join_as_of(dels, changelog(refs.unionByName(refs)))
    assert counts_of(count_by(matched, "item", "item")) == {"A": 2, "B": 3}


def _brute_prefix(rows, peers):
    out = {}
    for k, o, v, rid in rows:
        cands = [v2 for k2, o2, v2, _ in rows if k2 == k and (o2 <= o if peers else o2 < o) and v2 is not None]
        out[rid] = max(cands) if cands else None
    return out


def test_prefix_max_matches_plain_window_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for rid in range(600):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}"
        val = rnd.randrange(1000) if rnd.random() < 0.8 else None
        rows.append((key, rnd.randrange(-500, 500), val, rid))
    df = spark.createDataFrame(rows, "k string, o long, v long, rid long")
    for peers in (True, False):
        got = prefix_max(df, ["k"], "o", "v", "m", bucket_width=37, peers=peers)
        res = {r.rid: r.m for r in got.collect()}
        assert res == _brute_prefix(rows, peers)


def test_running_counts_have_no_gaps(spark):
    rnd = random.Random(3)
    rows = [("x" if rnd.random() < 0.5 else "y", rnd.randrange(0, 10_000) * 1000 * S, 0, i) for i in range(300)]
    df = spark.createDataFrame(rows, "item string, t long, partition int, offset long").withColumn("timestamp", F.timestamp_micros("t"))
    out = running_counts(df, "item", tiebreak=["partition", "offset"], bucket_width_us=3_600 * S).collect()
    for item in ("x", "y"):
        mine = sorted((r.timestamp, r.offset, r["count"]) for r in out if r.item == item)
        assert [c for _, _, c in mine] == list(range(1, len(mine) + 1))


def test_validity_intervals_agree_with_table_as_of(spark):
    rnd = random.Random(11)
    recs = []
    for off in range(200):
        key = f"d{rnd.randrange(8)}".encode()
        val = None if rnd.random() < 0.15 else f"i{rnd.randrange(5)}".encode()
        recs.append((key, val, 0, off, rnd.randrange(0, 100) * S))
    ch = changelog(envelope_rows(spark, recs, "item_ref_topic"))
    iv = validity_intervals(ch, bucket_width_us=7 * S).collect()
    for t in [0, 5, 17, 33, 50, 64, 99, 150]:
        at = dt.datetime.fromtimestamp(t, tz=dt.timezone.utc)
        want = {r.delivery_id: r.item for r in table_as_of(ch, at).collect()}
        have = {
            r.delivery_id: r.item
            for r in iv
            if r.valid_from <= at.replace(tzinfo=None) and (r.valid_to is None or at.replace(tzinfo=None) < r.valid_to)
        }
        assert have == want, t
