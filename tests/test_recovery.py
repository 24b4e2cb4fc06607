"""What a job dropped or set aside and wins back later: late items and corrected payloads."""

import pytest
from pyspark.sql import functions as F

from keyfold.operators.tables import join_as_of
from keyfold.plans import bookings, deliveries, replay
from keyfold.schemas import FIX_ENVELOPE
from test_queries import as_set, brute_changes, load


@pytest.fixture(params=["small", "odd"])
def root(request, small, odd):
    return small if request.param == "small" else odd


def test_late_item_matches(spark, root):
    """Equal to trying the table at every later change of the id."""
    by_key = {k: g.sort_values("ts") for k, g in brute_changes(root).groupby("k")}

    def item_at(changes, ts):
        upto = changes[changes.ts <= ts]
        return upto.sort_values(["offset", "partition"])["item"].iloc[-1] if len(upto) else None

    want = set()
    for r in bookings.decode_json(spark, root).toPandas().itertuples():
        changes = by_key.get(r.deliveryId)
        if r.corrupt or r.deliveryId is None or (changes is not None and item_at(changes, r.timestamp) is not None):
            continue
        later = [] if changes is None else changes.ts[changes.ts > r.timestamp].unique()
        found = next(((item_at(changes, ts), ts) for ts in later if item_at(changes, ts) is not None), None)
        wait = None if found is None else int((found[1] - r.timestamp).value // 1000)
        want.add((r.partition, r.offset, r.deliveryId, None if found is None else found[0], wait))
    rows = deliveries.late_item_matches(spark, root).collect()
    assert want == {(r.partition, r.offset, r.deliveryId, r.item, r.wait_us) for r in rows} and len(rows) == len(want)
    assert all((r.matched_at is None) == (r.wait_us is None) and (r.wait_us or 1) > 0 for r in rows)
    assert any(r.wait_us for r in rows)


def fixes_of(spark, root):
    return spark.read.schema(FIX_ENVELOPE).parquet(f"{root}/booking_fix_feed.parquet")


def corrected_counts(spark, root):
    """The job's counts if the newest good correction of every bad record had landed instead of it."""
    fixes = fixes_of(spark, root)
    state = bookings.decode_bookings(fixes).select("partition", "offset", "corrupt", "deliveryId").toPandas().set_index(["partition", "offset"])
    decoded = bookings.decode_json(spark, root).toPandas().set_index(["partition", "offset"])
    bad = set(decoded.index[decoded.corrupt])
    newest = {}
    for r in load(root, "booking_fix_feed").sort_values(["timestamp", "offset", "partition"]).itertuples():
        if (r.source_partition, r.source_offset) in bad and not state.corrupt[r.partition, r.offset]:
            newest[int(r.source_partition), int(r.source_offset)] = state.deliveryId[r.partition, r.offset]
    found = spark.createDataFrame([(*place, key) for place, key in newest.items()], "partition int, offset long, deliveryId string")
    found = found.join(bookings.decode_json(spark, root).select("partition", "offset", "timestamp"), ["partition", "offset"])
    all_ = deliveries.deliveries(spark, root).select("partition", "offset", "timestamp", "deliveryId").unionByName(found)
    return deliveries.count_items(join_as_of(all_, deliveries.ref_changes(spark, root))).toPandas(), bad - set(newest), len(newest)


def test_quarantine_replay(spark, root, tmp_path, monkeypatch):
    want, left, fixed = corrected_counts(spark, root)
    store = replay.start(spark, root, str(tmp_path))
    before = store.counts().toPandas().set_index("item")["count"]
    changes, fixes = deliveries.ref_changes(spark, root), fixes_of(spark, root)

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(replay, "publish", fail)
    with pytest.raises(OSError, match="made up"):
        replay.replay(store, fixes, changes)
    assert store.counts().toPandas().set_index("item")["count"].sort_index().equals(before.sort_index())
    monkeypatch.undo()

    assert fixed and replay.replay(store, fixes, changes)
    assert not replay.replay(store, fixes, changes)
    got = store.counts().toPandas()
    assert as_set(got, ["item", "count"]) == as_set(want, ["item", "count"]) and len(got) == len(want)
    assert as_set(store.quarantine().toPandas(), ["partition", "offset"]) == left
    published = spark.read.parquet(store.topic).where(F.col("batch_id") == 1).count()
    assert published == store.replayed().count() < len(got)
    result = replay.quarantine_replay(spark, root, str(tmp_path / "whole")).toPandas()
    assert as_set(result, ["item", "count"]) == as_set(want, ["item", "count"])
    assert result.replayed.sum() == got["count"].sum() - before.sum()
