"""Job laws over the sf0.01 tables: sinks, resume, snapshots, ingest and wire."""

import pytest
from pyspark.sql import functions as F

from stockpulse.plans import alert_jobs, ledger_views, wire_jobs
from stockpulse.sources import wire as Wire
from stockpulse.sources.sinks import read_output


def test_inventory_sink_rerun_leaves_one_copy(spark, sf001, tmp_out):
    first = wire_jobs.inventory_sink(spark, sf001, out_dir=tmp_out).count()
    again = wire_jobs.inventory_sink(spark, sf001, out_dir=tmp_out)
    assert again.count() == first
    assert again.select("partition", "seq").distinct().count() == first


def test_alert_sink_values_carry_no_window(spark, sf001, tmp_out):
    out = wire_jobs.alert_sink(spark, sf001, out_dir=tmp_out)
    parsed = out.select(F.json_object_keys(F.col("value").cast("string")).alias("k")).distinct().collect()
    assert {tuple(sorted(r.k)) for r in parsed} == {("itemId", "message", "rejectedTransactionCount")}


def test_resume_equals_ledger_for_keys_without_snapshot(spark, sf001, tmp_out):
    resumed = ledger_views.resume_ledger(spark, sf001, out_dir=tmp_out)
    snap = spark.read.parquet(f"{sf001}/inventory_snapshot.parquet")
    offsets = snap.groupBy("partition").agg(F.max("committed_seq").alias("c"))
    full = ledger_views.stock_ledger(spark, sf001).join(offsets, "partition", "left")
    # Keys with applied rows but no snapshot row start from 0 on resume, so the
    # law is checked on keys with no applied rows at all.
    applied = full.filter(F.col("seq") <= F.col("c")).select("key").distinct()
    full = full.filter(F.col("c").isNull() | (F.col("seq") > F.col("c"))).drop("c")
    outside = snap.select(F.col("item_id").alias("key")).unionByName(applied)
    new_keys = full.join(outside, "key", "left_anti")
    mine = resumed.join(outside, "key", "left_anti")
    assert new_keys.count() > 0
    assert mine.exceptAll(new_keys).count() == 0 and new_keys.exceptAll(mine).count() == 0


def test_snapshot_upsert_one_row_per_item_and_offsets(spark, sf001, tmp_out):
    snap = ledger_views.snapshot_upsert(spark, sf001, out_dir=tmp_out)
    assert snap.count() == snap.select("item_id").distinct().count()
    per_part = snap.groupBy("partition").agg(F.countDistinct("committed_seq").alias("n")).collect()
    assert all(r.n == 1 for r in per_part)
    txn_max = spark.read.parquet(f"{sf001}/txn_events.parquet").groupBy("partition").agg(F.max("seq").alias("m"))
    joined = snap.select("partition", "committed_seq").distinct().join(txn_max, "partition")
    assert joined.filter(F.col("committed_seq") < F.col("m")).count() == 0


def test_encode_decode_law_on_table(spark, sf001):
    enc = wire_jobs.encode_records(spark, sf001)
    raw = enc.select("partition", F.col("seq").alias("offset"), "key", "value",
                     F.lit(None).cast("timestamp").alias("log_time"))
    back = Wire.decoded(Wire.decode_transactions(raw))
    src = spark.read.parquet(f"{sf001}/txn_events.parquet").dropDuplicates(["partition", "seq"])
    cols = ["partition", "seq", "key", "item_id", "item_name", "quantity", "price", "txn_count", "state", "request"]
    assert back.count() == src.count()
    assert back.select(*cols).exceptAll(src.select(*cols)).count() == 0


def test_window_laws(spark, sf001):
    fw = alert_jobs.final_window_counts(spark, sf001)
    t = fw.filter("window_kind = 'tumbling'").drop("window_kind")
    h = fw.filter("window_kind = 'hopping'").drop("window_kind")
    assert t.exceptAll(h).count() == 0  # each closed tumbling window is a closed hopping window
    sweep = {(r.size_s, r.hop_s, r.grace_s): r.alerts for r in alert_jobs.alert_parameter_sweep(spark, sf001).collect()}
    assert sweep[(20, 20, 0)] == alert_jobs.threshold_filter(spark, sf001).filter("window_kind = 'tumbling'").count()
    assert sweep[(20, 2, 0)] == alert_jobs.threshold_filter(spark, sf001).filter("window_kind = 'hopping'").count()


def test_flushed_closed_rows_are_the_alert_jobs(spark, sf001):
    fl = alert_jobs.flushed_fraud_alerts(spark, sf001).filter("closed")
    fa = alert_jobs.format_alerts(spark, sf001)
    cols = ["window_kind", "item_id", "window_start", "rejected_count", "message"]
    assert fl.select(*cols).exceptAll(fa.select(*cols)).count() == 0
    assert fa.select(*cols).exceptAll(fl.select(*cols)).count() == 0


def test_phase_zero_matches_tumbling(spark, sf001):
    ph = alert_jobs.window_phase_sweep(spark, sf001).filter("phase_s = 0").select("item_id", "alerts")
    t = alert_jobs.format_alerts(spark, sf001).filter("window_kind = 'tumbling'").groupBy("item_id").count()
    assert ph.exceptAll(t.withColumnRenamed("count", "alerts")).count() == 0


def test_inventory_as_of_late_equals_current(spark, sf001):
    import datetime as dt

    late = ledger_views.inventory_as_of(spark, sf001, as_of=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    cur = ledger_views.current_inventory(spark, sf001)
    assert late.select("key", "seq", "quantity").exceptAll(cur.select("key", "seq", "quantity")).count() == 0


@pytest.mark.parametrize("name", ["decode_transactions", "decode_inventory_updates", "decode_alerts", "read_outputs"])
def test_decoders_write_quarantine(spark, sf001, tmp_out, name):
    out = getattr(wire_jobs, name)(spark, sf001, out_dir=tmp_out)
    assert out.count() > 0
    assert read_output(spark, tmp_out, "quarantine").count() > 0


def test_snapshot_drift_on_made_up_tables(spark, tmp_path):
    from helpers import frame, txn_rows

    rows = txn_rows([(1, "ADD", 10, 0), (1, "SHIPPING", 4, 1), (2, "ADD", 5, 2), (1, "ADD", 100, 3)])
    frame(spark, rows).write.parquet(str(tmp_path / "txn_events.parquet"))
    snap = spark.createDataFrame(
        [(1, 0, 1, "x", 6, None, None, None), (3, 0, 1, "y", 7, None, None, None)],
        "item_id long, partition int, committed_seq long, item_name string, quantity long, "
        "price decimal(18,2), last_update timestamp, latest_transaction string",
    )
    snap.write.parquet(str(tmp_path / "inventory_snapshot.parquet"))
    got = {r.item_id: (r.snapshot_quantity, r.replayed_quantity, r.drift)
           for r in ledger_views.snapshot_drift(spark, str(tmp_path)).collect()}
    # Offsets 0 and 1 were applied: item 1 reached 10 - 4 = 6, item 2's row (seq 2) was not applied.
    assert got == {1: (6, 6, 0), 3: (7, None, None)}


def test_window_assignment_laws(spark, sf001):
    rejected = ledger_views.rejected_transactions(spark, sf001).count()
    tw = alert_jobs.tumbling_windows(spark, sf001)
    hw = alert_jobs.hopping_windows(spark, sf001)
    assert tw.count() == rejected and hw.count() == 10 * rejected
    for w in (tw, hw):
        outside = w.filter((F.col("event_time") < F.col("window_start")) | (F.col("event_time") >= F.col("window_end")))
        assert outside.count() == 0
    assert tw.select("partition", "seq", "window_start").exceptAll(hw.select("partition", "seq", "window_start")).count() == 0


def test_rejections_are_oversized_shipments(spark, sf001):
    led = ledger_views.stock_ledger(spark, sf001)
    rej = led.filter("state = 'REJECTED'")
    judged = rej.filter("request = 'SHIPPING'")
    # A rejected shipment leaves the stock as it was, and that stock is below the quantity.
    assert judged.filter(F.col("stock_after") >= F.col("quantity")).count() == 0
    assert rej.filter("request = 'ADD'").count() == 0


def test_publish_offsets_ascend_with_source_order(spark, sf001, tmp_out):
    from pyspark.sql import Window

    pub = wire_jobs.publish_transactions(spark, sf001, out_dir=tmp_out)
    w = Window.partitionBy("partition").orderBy("source_seq")
    assert pub.withColumn("p", F.lag("offset").over(w)).filter(F.col("p") >= F.col("offset")).count() == 0
    assert pub.count() == spark.read.parquet(f"{sf001}/txn_events.parquet").select("partition", "seq").distinct().count()


def test_inventory_encoding_round_trip(spark, sf001):
    enc = wire_jobs.encode_inventory_updates(spark, sf001)
    raw = enc.select("partition", F.col("seq").alias("offset"), "key", "value",
                     F.lit(None).cast("timestamp").alias("log_time"))
    back = Wire.decoded(Wire.decode_inventory_updates(raw))
    src = ledger_views.inventory_changelog(spark, sf001)
    cols = ["key", "item_id", "item_name", "quantity", "price"]
    assert back.count() == src.count()
    got = back.select(F.col("offset").alias("seq"), *cols, F.col("latest_transaction.state").alias("st"))
    exp = src.select("seq", *cols, F.col("latest_transaction.state").alias("st"))
    assert got.exceptAll(exp).count() == 0


def test_raw_log_job_equals_alert_job_on_decoded_log(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.1"
    decoded = wire_jobs.decode_transactions(spark, sf, out_dir=str(tmp_path / "d"))
    decoded.write.parquet(str(tmp_path / "t" / "txn_events.parquet"))
    direct = alert_jobs.hopping_fraud_alerts(spark, str(tmp_path / "t"), out_dir=str(tmp_path / "a"))
    raw = wire_jobs.raw_log_hopping_alerts(spark, sf, out_dir=str(tmp_path / "b"))
    assert raw.count() == direct.count() > 0
    assert raw.exceptAll(direct).count() == 0


def test_ledger_only_judges_rows_without_time(spark, tmp_path):
    from helpers import frame, txn_rows

    rows = txn_rows([(1, "ADD", 5, None), (1, "SHIPPING", 3, None), (1, "SHIPPING", 9, 4), (2, "SHIPPING", None, 5)])
    frame(spark, rows).write.parquet(str(tmp_path / "txn_events.parquet"))
    out = ledger_views.ledger_only(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    got = sorted((r.seq, r.quantity, r.latest_transaction.state) for r in out.collect())
    assert got == [(0, 5, "APPROVED"), (1, 2, "APPROVED"), (2, 2, "REJECTED")]
    assert out.filter(F.col("processing_time").isNull()).count() == 0
    logged = read_output(spark, str(tmp_path / "out"), "update-log").count()
    assert logged == 3


def test_resume_on_made_up_tables(spark, tmp_path):
    from helpers import frame, txn_rows

    # Offsets 0..1 were applied before the stop; item 1 had 7 in stock then.
    rows = txn_rows([(1, "ADD", 100, 0), (2, "ADD", 1, 1), (1, "SHIPPING", 5, 2), (2, "SHIPPING", 2, None),
                     (3, "SHIPPING", 1, 3)])
    frame(spark, rows).write.parquet(str(tmp_path / "txn_events.parquet"))
    snap = spark.createDataFrame(
        [(1, 0, 1, "x", 7, None, None, None)],
        "item_id long, partition int, committed_seq long, item_name string, quantity long, "
        "price decimal(18,2), last_update timestamp, "
        "latest_transaction struct<item_id:bigint,item_name:string,quantity:bigint,price:decimal(18,2),"
        "txn_count:int,txn_time:timestamp,state:string,request:string>",
    )
    snap.write.parquet(str(tmp_path / "inventory_snapshot.parquet"))
    out = ledger_views.resume_ledger(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    got = sorted((r.seq, r.key, r.state, r.stock_after) for r in out.collect())
    # Item 2 has no snapshot row: it restarts from 0, so its shipment of 2 is rejected.  Its
    # time-less row takes the partition time, which the skipped rows still set.
    assert got == [(2, 1, "APPROVED", 2), (3, 2, "REJECTED", 0), (4, 3, "REJECTED", 0)]
    snap_new = ledger_views.snapshot_upsert(spark, str(tmp_path), out_dir=str(tmp_path / "s"))
    rows_new = {r.item_id: (r.quantity, r.committed_seq) for r in snap_new.collect()}
    assert rows_new == {1: (2, 4), 2: (0, 4), 3: (0, 4)}


def test_segmented_ledger_after_offset_equals_resume(spark, sf001, tmp_out):
    seg = ledger_views.segmented_ledger(spark, sf001)
    offsets = spark.read.parquet(f"{sf001}/inventory_snapshot.parquet").groupBy("partition").agg(
        F.max("committed_seq").alias("c"))
    after = seg.join(offsets, "partition", "left").filter(F.col("c").isNull() | (F.col("seq") > F.col("c"))).drop("c")
    resumed = ledger_views.resume_ledger(spark, sf001, out_dir=tmp_out)
    cols = resumed.columns
    assert after.count() == resumed.count()
    assert after.select(*cols).exceptAll(resumed.select(*cols)).count() == 0
