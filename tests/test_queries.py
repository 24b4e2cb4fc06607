"""Jobs over the landings, checked against brute-force pandas versions.

Each runs on the smallest data set and on the odd copy (nulls, repeated rows,
repeated keys).
"""

import json

import pandas as pd
import pytest

from keyfold.plans import bookings, deliveries, landings, legacy, reference


def load(root, name):
    df = pd.read_parquet(f"{root}/{name}.parquet")
    return df.drop_duplicates(subset=["topic", "partition", "offset"]).reset_index(drop=True)


def text(b):
    return None if b is None else b.decode("utf-8", "replace")


def as_set(df, cols):
    return set(map(tuple, df[cols].astype(object).where(df[cols].notna(), None).values.tolist()))


@pytest.fixture(params=["small", "odd"])
def root(request, small, odd):
    return small if request.param == "small" else odd


def brute_changes(root):
    r = load(root, "item_ref_feed")
    r = r.assign(k=r.key.map(text), item=r.value.map(text), ts=r.timestamp.dt.tz_localize(None))
    return r[r.k.notna()]


def brute_latest(root):
    r = brute_changes(root).sort_values(["offset", "partition"])
    last = r.groupby("k").tail(1)
    return last[last.item.notna()]


def test_latest_by_key(spark, root):
    got = reference.latest_by_key(spark, root).toPandas()
    exp = brute_latest(root)
    assert as_set(got, ["delivery_id", "item", "offset"]) == as_set(exp, ["k", "item", "offset"])


def test_join_asof_and_counts(spark, root):
    decoded = bookings.decode_json(spark, root).toPandas()
    good = decoded[~decoded.corrupt & decoded.deliveryId.notna()]
    ch = brute_changes(root)
    by_key = {k: g for k, g in ch.groupby("k")}
    exp = []
    for r in good.itertuples():
        g = by_key.get(r.deliveryId)
        if g is None:
            continue
        e = g[g.ts <= r.timestamp]
        if len(e) == 0:
            continue
        w = e.sort_values(["offset", "partition"]).iloc[-1]
        if w["item"] is not None:
            exp.append((r.partition, r.offset, w["item"], w["offset"]))
    got = deliveries.join_asof(spark, root).toPandas()
    assert as_set(got, ["partition", "offset", "item", "ref_offset"]) == set(exp)
    counts = deliveries.deliveries_per_item(spark, root).toPandas()
    assert counts["count"].sum() == len(exp)
    unmatched = deliveries.unmatched_deliveries(spark, root).toPandas()
    assert len(unmatched) + len(exp) == len(decoded[~decoded.corrupt])


def test_source_offsets_and_dedup(spark, root):
    got = landings.source_offsets(spark, root).toPandas()
    frames = [load(root, n) for n in landings.LANDINGS]
    allr = pd.concat(frames)
    exp = allr.groupby(["topic", "partition"]).agg(min_offset=("offset", "min"), max_offset=("offset", "max"), records=("offset", "size"))
    got = got.set_index(["topic", "partition"])[["min_offset", "max_offset", "records"]]
    assert got.sort_index().equals(exp.sort_index().astype(got.dtypes.to_dict()))
    rep = landings.dedup_envelope(spark, root).toPandas()
    for name in landings.LANDINGS:
        raw = pd.read_parquet(f"{root}/{name}.parquet")
        mine = rep[rep.table_name == name]
        assert mine["rows"].sum() == len(raw)
        assert mine["records"].sum() == len(raw.drop_duplicates(subset=["topic", "partition", "offset"]))


def test_late_arrivals(spark, root):
    got = landings.late_arrivals(spark, root).toPandas()
    exp = []
    for name in ("booking_feed", "item_ref_feed"):
        df = load(root, name).sort_values("offset")
        for (topic, part), g in df.groupby(["topic", "partition"]):
            high = None
            for r in g.itertuples():
                if high is not None and r.timestamp < high:
                    exp.append((topic, part, r.offset))
                high = r.timestamp if high is None else max(high, r.timestamp)
    assert as_set(got, ["topic", "partition", "offset"]) == set(exp)
    assert (got.lateness_us > 0).all()


def test_legacy_export(spark, root):
    got = legacy.legacy_state_export(spark, root).toPandas()
    lg = load(root, "legacy_changelog").sort_values(["offset", "partition"])
    last = lg.groupby(["topic", "key"]).tail(1)
    last = last[last.value.notna()]
    assert len(got) == len(last)
    counts = got[got.store == "ITEM_COUNT_STORE"]
    exp = {text(r.key): int.from_bytes(r.value, "big", signed=True) for r in last.itertuples() if r.topic.endswith("0000000007-changelog")}
    assert dict(zip(counts.key, counts["count"])) == exp


def test_strict_job_reports_bad_payloads(spark, root):
    rep = deliveries.deliveries_per_item_strict(spark, root).toPandas()
    decoded = bookings.decode_json(spark, root).toPandas()
    assert len(rep) == int(decoded.corrupt.sum())


def test_drift_and_daily_tires_add_up(spark, small):
    drift = deliveries.item_count_drift(spark, small).toPandas()
    joined, final = deliveries.join_asof(spark, small).toPandas(), deliveries.join_snapshot(spark, small).count()
    assert drift.drift.sum() == final - len(joined)
    assert drift[drift.count_as_of > 0].set_index("item").count_as_of.to_dict() == joined.item.value_counts().to_dict()
    daily = deliveries.daily_tires_booked(spark, small).toPandas()
    assert not daily.duplicated(["day", "destination", "item"]).any()
    assert daily.groupby("item").deliveries.sum().to_dict() == joined.item.value_counts().to_dict()
    assert daily.tires.sum() == deliveries.enrich_field(spark, small).toPandas().numberOfTires.sum()


def test_rekey_and_enrich(spark, root):
    """Records keep all other fields when they are keyed by their delivery id or get the looked-up item."""
    fields = ["truckId", "numberOfTires", "destination"]
    decoded = bookings.decode_json(spark, root).toPandas()
    good = decoded[~decoded.corrupt]
    keyed = bookings.rekey(spark, root).toPandas()
    assert as_set(keyed, ["partition", "offset", "new_key", *fields, "item"]) == as_set(good, ["partition", "offset", "deliveryId", *fields, "item"])
    items = deliveries.join_asof(spark, root).select("partition", "offset", "item").toPandas()
    want = good.drop(columns="item").merge(items, on=["partition", "offset"])
    enriched = deliveries.enrich_field(spark, root).toPandas()
    columns = ["partition", "offset", "deliveryId", *fields, "item"]
    assert len(enriched) == len(want) and as_set(enriched, columns) == as_set(want, columns)
