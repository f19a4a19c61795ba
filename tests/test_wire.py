"""Wire keys, times and JSON values: round trips and decoding rules."""

import datetime as dt

from pyspark.sql import functions as F

from stockpulse.functions.wire import key_from_bytes, key_to_bytes, time_from_text, time_to_text
from stockpulse.sources import wire as Wire


def test_key_round_trip_and_bad_lengths(spark):
    keys = [145, -1, -(2**63), 2**63 - 1, None]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    back = [r[0] for r in df.select(key_from_bytes(key_to_bytes(F.col("k")))).collect()]
    assert back == keys
    raw = spark.createDataFrame([(b"145",), (b"\x00" * 7 + b"\x91",)], "b binary")
    assert [r[0] for r in raw.select(key_from_bytes(F.col("b"))).collect()] == [None, 145]


def test_time_text_twelve_hour_round_trip(spark):
    ts = [dt.datetime(2026, 5, 4, 13, 5, 7, 900000), dt.datetime(2026, 5, 4, 12, 30), dt.datetime(2026, 5, 4, 0, 30)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    text = [r[0] for r in df.select(time_to_text(F.col("t"))).collect()]
    assert text == ["04-05-2026 01:05:07", "04-05-2026 12:30:00", "04-05-2026 12:30:00"]
    back = [r[0] for r in df.select(time_from_text(time_to_text(F.col("t")))).collect()]
    assert back == [dt.datetime(2026, 5, 4, 1, 5, 7), dt.datetime(2026, 5, 4, 0, 30), dt.datetime(2026, 5, 4, 0, 30)]


def test_time_text_lenient_forms(spark):
    texts = ["31-04-2026 13:00:00", "04-05-2026 00:10:00", "2026-05-04T06:03:15Z", "4-5-2026 01:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(time_from_text(F.col("s"))).collect()]
    assert got == [dt.datetime(2026, 5, 1, 13), dt.datetime(2026, 5, 4, 0, 10), None, None]


def record(value, key=b"\x00" * 7 + b"\x01", offset=0):
    return (0, offset, key, None if value is None else value.encode(), None)


LOG = "partition int, offset long, key binary, value binary, log_time timestamp"


def test_decode_defaults_nulls_and_corrupt(spark):
    recs = [
        record('{"itemId":1,"quantity":"7","time":"04-05-2026 01:00:00","transactionRequest":"ADD"}', offset=0),
        record('{"itemId":1,"quantity":5.9,"price":null,"state":null,"time":1777874655175}', offset=1),
        record('{"itemId":1,"state":"SHOPPING"}', offset=2),
        record('{"itemId":1 "quantity":1}', offset=3),
        record(None, offset=4),
        record('{"itemId":1}', key=b"145", offset=5),
        record('{"itemId":1,"transactionRequest":"shipping"}', offset=6),
        record('{"itemId":1,"time":"2026-05-04T06:03:15Z"}', offset=7),
    ]
    d = Wire.decode_transactions(spark.createDataFrame(recs, LOG))
    got = {r.seq: r for r in d.collect()}
    assert got[0].reason is None and got[0].quantity == 7 and str(got[0].price) == "0.00" and got[0].state == "CREATED"
    assert got[1].reason is None and got[1].quantity == 5 and got[1].price is None and got[1].state is None
    assert got[1].txn_time == dt.datetime(2026, 5, 4, 6, 4, 15, 175000)
    assert [got[i].reason for i in range(2, 8)] == [
        "bad_state", "malformed_json", "null_value", "bad_key", "bad_request", "bad_time",
    ]


def test_encode_then_decode_round_trip(spark):
    from helpers import frame, txn_rows

    rows = txn_rows([(145, "ADD", 3, 5), (-1, "SHIPPING", None, None), (2**63 - 1, None, 0, 50400)], price=None)
    enc = Wire.encode_transactions(frame(spark, rows))
    raw = enc.select("partition", F.col("seq").alias("offset"), "key", "value", F.lit(None).cast("timestamp").alias("log_time"))
    back = Wire.decoded(Wire.decode_transactions(raw)).orderBy("seq").collect()
    assert [r.key for r in back] == [145, -1, 2**63 - 1]
    assert [r.request for r in back] == ["ADD", "SHIPPING", None]
    assert back[2].txn_time == dt.datetime(2024, 1, 1, 2, 0)  # 14:00 comes back as 02:00


def test_inventory_and_alert_decoding(spark):
    inv = record('{"itemId":2,"latestTransaction":{"itemId":2,"state":"REJECTED","transactionRequest":"SHIPPING"}}')
    missing = record("{}", offset=1)
    bad_nested = record('{"itemId":2,"latestTransaction":{"state":"PENDING"}}', offset=2)
    d = {r.offset: r for r in Wire.decode_inventory_updates(spark.createDataFrame([inv, missing, bad_nested], LOG)).collect()}
    assert d[0].reason is None and d[0].latest_transaction.state == "REJECTED" and d[0].quantity == 0
    assert d[1].reason is None and d[1].item_name == "" and str(d[1].price) == "0.00" and d[1].latest_transaction is None
    assert d[2].reason.startswith("latest_transaction:")
    al = Wire.decode_alerts(spark.createDataFrame([record('{"itemId":3,"message":"m"}'), record("[1", offset=1)], LOG))
    a = {r.offset: r for r in al.collect()}
    assert a[0].reason is None and a[0].rejected_count is None and a[1].reason == "malformed_json"


def test_twenty_four_hour_clock_round_trips(spark):
    ts = [dt.datetime(2026, 5, 4, 13, 5, 7), dt.datetime(2026, 5, 4, 12, 30)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    back = df.select(time_from_text(time_to_text(F.col("t"), "24h"), "24h")).collect()
    assert [r[0] for r in back] == ts
