"""Payload decoding, UTF-8 repair and the count wire form."""

import pytest
from pyspark.sql import functions as F

from keyfold.functions.payload import decode_delivery, decode_payloads, encode_delivery, payload_field_names
from keyfold.functions.text import utf8_text
from keyfold.functions.wire import be8_to_long, long_to_be8, long_to_be8_hex

# Payloads made up for the test, one per decoding rule.
CASES = [
    ('{"deliveryId":"d1","numberOfTires":4,"x":1}', ("d1", 4), None),
    ("{}", (None, None), None),
    ('{"DeliveryId":"d"}', (None, None), None),
    ('{"deliveryId":7}', ("7", None), None),
    ('{"deliveryId":"a","deliveryId":"b"}', ("b", None), None),
    ("{'deliveryId':'d'}", ("d", None), None),
    ('{deliveryId:"d"}', ("d", None), None),
    ('{"numberOfTires":"4"}', (None, 4), None),
    ('{"numberOfTires":4.0}', (None, 4), None),
    ('{"numberOfTires":4.5}', (None, None), "bad_tires"),
    ('{"numberOfTires":3000000000}', (None, None), "bad_tires"),
    ('{"numberOfTires":"four"}', (None, None), "bad_tires"),
    ('{"deliveryId":', (None, None), "malformed"),
    ("null", (None, None), "not_an_object"),
    ('[{"deliveryId":"d"}]', (None, None), "not_an_object"),
    ("42", (None, None), "not_an_object"),
    ("", (None, None), "empty_value"),
    (None, (None, None), "null_value"),
    ("{deliveryId:d}", (None, None), "malformed"),
    ('{"deliveryId":1.50}', ("1.5", None), None),
    ('{"deliveryId":"d"} x', ("d", None), None),
    ('{"deliveryId":" padded "}', (" padded ", None), None),
]


def test_decode_cases(spark):
    rows = [(None if v is None else v.encode("utf-8"),) for v, _, _ in CASES]
    df = spark.createDataFrame(rows, "value binary").select(decode_delivery("value").alias("d"))
    got = [(r.d.deliveryId, r.d.numberOfTires, r.d.reason, r.d.corrupt) for r in df.collect()]
    for (payload, (did, tires), reason), (g_id, g_tires, g_reason, g_corrupt) in zip(CASES, got):
        assert (g_id, g_tires, g_reason) == (did, tires, reason), payload
        assert g_corrupt == (reason is not None)


def test_bad_record_fields_are_null(spark):
    df = spark.createDataFrame([(b'{"deliveryId":"x","numberOfTires":4.5}',)], "value binary")
    d = df.select(decode_delivery("value").alias("d")).first().d
    assert d.corrupt and d.deliveryId is None and d.reason == "bad_tires"


def test_invalid_utf8_becomes_replacement(spark):
    raw = [b"WH-\xff\xfe", b"\xe2\x82A", b"ok", b"", None]
    got = [r.t for r in spark.createDataFrame([(b,) for b in raw], "b binary").select(utf8_text("b").alias("t")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_encode_then_decode_gives_same_fields(spark):
    df = spark.createDataFrame(
        [("d<1>", "t&1", 6, "Zoë's = dock", None), (None, None, None, None, None)],
        "deliveryId string, truckId string, numberOfTires int, destination string, item string",
    )
    enc = df.select(F.encode(encode_delivery(F.struct(*df.columns)), "UTF-8").alias("v"), *df.columns)
    back = enc.select(decode_delivery("v").alias("d"), *df.columns).collect()
    assert back[1].d.reason is None and back[0].d.destination == "Zoë's = dock" and back[0].d.numberOfTires == 6
    assert enc.collect()[1].v == b"{}"


def test_field_names(spark):
    df = spark.createDataFrame([(b'{"a":1,"a":2,b:3}',)], "v binary")
    assert sorted(df.select(payload_field_names("v").alias("n")).first().n) == ["a", "b"]


def test_count_wire_roundtrip(spark):
    vals = [0, 1, 258, -1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in vals], "n long")
    rows = df.select(long_to_be8_hex("n").alias("h"), be8_to_long(long_to_be8("n")).alias("back")).collect()
    assert rows[2].h == "0000000000000102"
    assert rows[3].h == "FFFFFFFFFFFFFFFF"
    assert [r.back for r in rows] == vals


def test_count_wire_rejects_other_lengths(spark):
    df = spark.createDataFrame([(b"\x01\x02",)], "b binary")
    with pytest.raises(Exception):
        df.select(be8_to_long("b")).collect()


def test_numbers_written_in_any_way_decode_alike(spark):
    written = {"7": 7, "007": 7, "+7": 7, " 7 ": 7, "7.0": 7, "7e2": 700, "-0": 0, "-2147483648": -(2**31), "2147483648": None, "": None, "7.5": None}
    rows = [(f'{{"numberOfTires":"{text}"}}'.encode(),) for text in written]
    got = [r.d for r in decode_payloads(spark.createDataFrame(rows, "value binary")).collect()]
    assert [d.numberOfTires for d in got] == list(written.values())
    assert [d.reason for d in got] == [None if n is not None else "bad_tires" for n in written.values()]


def test_a_filter_on_decoded_fields_does_not_judge_the_payload_again(spark):
    good = decode_payloads(spark.createDataFrame([(b"{}",)], "value binary")).where("not d.corrupt and d.deliveryId is not null")
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert not [line for line in plan.splitlines() if "Filter" in line and "decimal" in line]
