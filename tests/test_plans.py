"""Physical plans of the batch jobs: JVM-side expressions, pruned scans."""

import pytest

from keyfold.plans import bookings, deliveries, reference


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [deliveries.join_asof, deliveries.count_changelog, bookings.decode_json, reference.ref_validity_intervals],
)
def test_no_python_in_batch_plans(spark, small, job):
    text = plan(job(spark, small))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_as_of_filter_reaches_the_scan(spark, small):
    text = plan(reference.table_as_of(spark, small))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in text or "LessThanOrEqual(timestamp" in text


@pytest.mark.parametrize("job", [deliveries.join_asof, deliveries.count_changelog])
def test_payloads_are_decoded_once(spark, small, job):
    """The join works on a written table of ids, so its plan holds no JSON parse at all."""
    assert "from_json" in plan(bookings.decode_json(spark, small))
    assert "from_json" not in plan(job(spark, small))


def test_daily_runs_read_only_their_day(spark, small):
    dated = deliveries.by_day(bookings.bookings(spark, small), "test_days")
    day = deliveries.feed_days(dated)[3]
    found = dated.where(dated["day"] == day)
    assert 0 < len(found.inputFiles()) and "PartitionFilters: [isnotnull(day" in plan(found)
    assert dated.count() == bookings.bookings(spark, small).count()


def test_daily_runs_add_up_to_one_run(spark, small, tmp_path):
    booked = deliveries.by_day(bookings.bookings(spark, small), "test_days")
    changes = deliveries.by_day(reference.item_refs(spark, small), "test_days")
    days = deliveries.feed_days(booked, changes)[:2]
    for day in days:
        assert deliveries.run_increment(spark, booked.where(booked["day"] == day), changes.where(changes["day"] == day), str(tmp_path), day)
    found = {r["item"]: r["count"] for r in deliveries.stored_counts(spark, str(tmp_path)).collect()}
    whole = deliveries.matched(spark, small, deliveries.deliveries(spark, small).where(deliveries.F.to_date("timestamp") <= days[-1]))
    assert found == {r["item"]: r["count"] for r in deliveries.count_items(whole).collect()}


def test_daily_runs_look_up_only_ids_booked_that_day(spark, small, tmp_path, monkeypatch):
    booked = deliveries.by_day(bookings.bookings(spark, small), "test_days")
    changes = deliveries.by_day(reference.item_refs(spark, small), "test_days")
    looked, join = [], deliveries.join_as_of
    monkeypatch.setattr(deliveries, "join_as_of", lambda *sides: looked.append(sides) or join(*sides))
    for day in deliveries.feed_days(booked, changes)[:2]:
        deliveries.run_increment(spark, booked.where(booked["day"] == day), changes.where(changes["day"] == day), str(tmp_path), day)
    found, table = looked[1]
    assert "from_json" not in plan(found)
    carried = table.where(deliveries.F.to_date("timestamp") < day)
    ids = {r[0] for r in found.select("deliveryId").collect()}
    assert carried.count() > 0 and {r["delivery_id"] for r in carried.collect()} <= ids
