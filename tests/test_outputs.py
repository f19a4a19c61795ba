"""Outputs that are written again: reruns, other settings, appends, restarts and empty logs."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import at, frame, txn_rows
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.operators import ledger as L
from stockpulse.operators.ledger import keyed_fold
from stockpulse.plans import alert_jobs, ledger_views, wire_jobs
from stockpulse.schemas import TRANSACTION_SCHEMA
from stockpulse.sources import logs, wire
from stockpulse.sources.sinks import read_output


def burst_table(spark, folder, rejections):
    """A log in which one item is refused ``rejections`` times within a window."""
    rows = txn_rows([(7, "SHIPPING", 5, i * 0.5) for i in range(rejections)] + [(7, "SHIPPING", 5, 100)])
    frame(spark, rows).write.mode("overwrite").parquet(f"{folder}/txn_events.parquet")
    return str(folder)


def test_one_folder_serves_reruns_other_settings_and_new_input(spark, tmp_path):
    tables, out = burst_table(spark, tmp_path / "t", 12), str(tmp_path / "out")
    run = lambda **k: alert_jobs.tumbling_fraud_alerts(spark, tables, out_dir=out, **k)
    counts = lambda df: [r.rejected_count for r in df.collect()]
    assert counts(run()) == counts(run()) == [12]
    assert read_output(spark, out, "potential-fraud-alert").count() == 1
    assert counts(run(threshold=13)) == []
    assert len(counts(alert_jobs.hopping_fraud_alerts(spark, tables, out_dir=out))) > 1
    burst_table(spark, tmp_path / "t", 15)
    assert counts(run()) == [15]


def test_jobs_take_an_empty_log(spark, tmp_path):
    spark.createDataFrame([], TRANSACTION_SCHEMA).write.parquet(str(tmp_path / "txn_events.parquet"))
    for job in (alert_jobs.hopping_fraud_alerts, ledger_views.ledger_only, wire_jobs.inventory_sink):
        assert job(spark, str(tmp_path)).count() == 0
    totals = alert_jobs.alert_totals(spark, str(tmp_path)).collect()
    assert {(r.window_kind, r.alerts, r["items"], r.peak) for r in totals} == {("tumbling", 0, 0, None), ("hopping", 0, 0, None)}


def test_alert_totals(spark, tmp_path):
    totals = {r.window_kind: r for r in alert_jobs.alert_totals(spark, burst_table(spark, tmp_path, 12)).collect()}
    assert (totals["tumbling"].alerts, totals["tumbling"]["items"], totals["tumbling"].peak) == (1, 1, 12)
    assert totals["hopping"].alerts > 1 and totals["hopping"].peak == 12


def test_audit_counts_its_lines(spark, tmp_path):
    tables, out = burst_table(spark, tmp_path / "t", 12), str(tmp_path / "out")
    for _ in range(2):
        lines = alert_jobs.alert_audit(spark, tables, out_dir=out)
        totals = {r.window_kind: r.alerts for r in read_output(spark, out, "audit-totals").collect()}
        assert totals == {r.window_kind: r["count"] for r in lines.groupBy("window_kind").count().collect()}
        assert totals["tumbling"] == 1


def test_the_ledger_writes_what_it_cannot_judge(spark, tmp_path):
    rows = txn_rows([(1, "ADD", 5, 0), (1, "SHIPPING", None, 1), (1, "SHIPPING", 2, 2)])
    frame(spark, rows).write.parquet(f"{tmp_path}/txn_events.parquet")
    judged = ledger_views.stock_ledger(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    assert sorted((r.seq, r.stock_after) for r in judged) == [(0, 5), (2, 3)]
    held = read_output(spark, f"{tmp_path}/out", "quarantine").collect()
    assert [(r.seq, r.reason) for r in held] == [(1, "shipping_without_quantity")]


def test_topics_are_sent_by_partition_and_in_order(spark, tmp_path):
    rows = [r for p in range(5) for r in txn_rows([(p, "SHIPPING", 5, i * 0.5 if i < 40 else 100) for i in range(41)], partition=p)]
    frame(spark, rows).repartition(7).write.parquet(f"{tmp_path}/txn_events.parquet")
    sent = {}

    def send(topic, records):
        frame_ = logs.in_send_order(records.withColumn("value", F.coalesce(F.col("seq").cast("string"), F.lit("-"))))
        assert frame_.columns == ["key", "value", "partition"]
        sent[topic] = frame_.withColumn("task", F.spark_partition_id()).collect()

    alert_jobs.tumbling_fraud_alerts(spark, str(tmp_path), send=send)
    assert [len(sent[t]) for t in ("inventory", "rejected-transactions")] == [205, 205]
    assert [r.partition for r in sent["potential-fraud-alert"]] == [None] * 5
    for records in (sent["inventory"], sent["rejected-transactions"]):
        for p in range(5):
            mine = [r for r in records if r.partition == p]
            assert [int(r.value) for r in mine] == list(range(41)) and len({r.task for r in mine}) == 1


def test_appends_continue_the_offsets(spark, tmp_path):
    records = spark.createDataFrame([(p, i, b"k", b"v") for p in range(3) for i in range(50)],
                                    "partition int, n long, key binary, value binary")
    for batch in ("a", "b", "b"):
        logs.publish(records, str(tmp_path), batch, ["n"])
    log = read_output(spark, str(tmp_path), "log")
    assert log.count() == log.select("offset").distinct().count() == 300
    last = log.filter("batch_id = 'a'").agg(F.max("offset")).first()[0]
    assert log.filter("batch_id = 'b'").agg(F.min("offset")).first()[0] > last


def decoded(spark, values):
    raw = spark.createDataFrame([(0, i, bytes(7) + b"\x01", v.encode()) for i, v in enumerate(values)],
                                "partition int, offset long, key binary, value binary")
    return wire.decode_transactions(raw).orderBy("seq").collect()


def test_fractions_overlarge_days_and_nested_times(spark):
    base = '"itemId":1,"price":1,"transactionRequest":"ADD"'
    rows = decoded(spark, [
        f'{{{base},"quantity":2.9999999,"time":"01-02-2024 03:00:00"}}',
        f'{{{base},"quantity":"-2.9999999","time":"32-01-2024 03:00:00"}}',
        f'{{{base},"quantity":1,"extra":{{"time":"x"}},"time":1704067200000}}',
        f'{{{base},"quantity":1,"time":"1704067200000"}}',
    ])
    assert [r.reason for r in rows] == [None, None, None, "bad_time"]
    assert [r.quantity for r in rows[:2]] == [2, -2]
    assert rows[0].txn_time == rows[1].txn_time
    assert rows[2].txn_time.replace(tzinfo=None) in (dt.datetime(2024, 1, 1), dt.datetime.fromtimestamp(1704067200))


def test_inventory_updates_on_a_24_hour_clock(spark):
    txn = frame(spark, txn_rows([(1, "ADD", 5, 15 * 3600)]))
    updates = L.inventory_changelog(L.stock_ledger(txn))
    records = wire.encode_inventory_updates(updates, clock="24h").withColumnRenamed("seq", "offset")
    back = wire.decode_inventory_updates(records, clock="24h").first()
    first = updates.first()
    assert back.last_update == first.last_update == back.latest_transaction.txn_time


@pytest.mark.parametrize("kind, start, step, last", [
    (T.IntegerType(), 0, lambda s, r: s + 1, 3),
    (T.DecimalType(10, 2), Decimal("0.00"), lambda s, r: s + Decimal("0.50"), Decimal("1.50")),
    (T.StructType([T.StructField("n", T.IntegerType())]), {"n": 0}, lambda s, r: {"n": s["n"] + 2}, (6,)),
])
def test_fold_of_any_state(spark, kind, start, step, last):
    rows = spark.createDataFrame([(1, i) for i in range(3)], "key long, seq long")
    got = keyed_fold(rows, step, lambda key: start, kind).orderBy("seq").collect()
    assert got[-1].state == last
