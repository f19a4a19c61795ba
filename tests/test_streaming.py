"""Streaming jobs equal the batch jobs on a small made-up log, across restarts."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import frame, txn_rows
from stockpulse.operators import ledger as L
from stockpulse.operators import windows as W
from stockpulse.plans.detection import alerts_for, ledger_pass, window_counts_for
from stockpulse.plans.ledger_views import resume_ledger_of
from stockpulse.schemas import ALERT_COLUMNS, LEDGER_COLUMNS, TRANSACTION_SCHEMA
from stockpulse.session import cut
from stockpulse.sources.sinks import read_output
from stockpulse.streaming import ledger_stream, stateful


def made_up_log():
    rng = random.Random(7)
    specs = []
    t = 0
    for i in range(400):
        t += rng.choice([0, 0, 1, 1, 2])
        key = rng.choice([1, 2, 3, 4])
        req = rng.choice(["ADD", "SHIPPING", "SHIPPING", "SHIPPING"])
        qty = rng.choice([None, 1, 5, 20, 80]) if req == "SHIPPING" else rng.choice([None, 3, 10])
        when = None if i % 53 == 7 else (t - 30 if i % 41 == 5 else t)  # odd rows: no time, late
        specs.append((key, req, qty, when))
    rows = []
    for i, s in enumerate(specs):
        rows += txn_rows([s], partition=s[0] % 2, start_seq=i)
    return rows + rows[100:103]  # a few records read twice


ARROW_SCHEMA = pa.schema([
    ("key", pa.int64()), ("partition", pa.int32()), ("seq", pa.int64()), ("item_id", pa.int64()),
    ("item_name", pa.string()), ("quantity", pa.int64()), ("price", pa.decimal128(18, 2)),
    ("txn_count", pa.int32()), ("txn_time", pa.timestamp("us", tz="UTC")), ("state", pa.string()),
    ("request", pa.string()),
])


def write_batches(spark, rows, folder, cuts):
    ordered = sorted(rows, key=lambda r: (r[2], r[1]))
    arrow = pa.Table.from_pylist([dict(zip(TRANSACTION_SCHEMA.fieldNames(), r)) for r in ordered], schema=ARROW_SCHEMA)
    files = []
    for n, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        path = os.path.join(folder, f"batch-{n:03d}.parquet")
        pq.write_table(arrow.slice(lo, hi - lo), path)
        os.utime(path, (1000 + n, 1000 + n))
        files.append(path)
    return files


def run_in_phases(spark, tmp_path, rows, cuts, start):
    """Let ``start(source, checkpoint, out)`` run after each range of ``rows`` arrives."""
    staged, source = tmp_path / "staged", tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    for f in write_batches(spark, rows, str(staged), cuts):
        os.link(f, source / os.path.basename(f))
        start(str(source), ckpt, out)
    return ckpt, out


def same(got, expected):
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_stream_equals_batch_across_restarts(spark, tmp_path):
    rows = made_up_log()
    outputs = ledger_stream.StreamOutputs(specs=[W.TUMBLING, W.HOPPING], threshold=3, topics=True)

    def start(source, ckpt, out):
        stream = ledger_stream.transactions_stream(spark, source)
        ledger_stream.start_ledger_stream(stream, ckpt, out, outputs).awaitTermination()

    ckpt, out = run_in_phases(spark, tmp_path, rows, [0, 30, 31, 260, len(rows)], start)
    folded = cut(ledger_pass(frame(spark, rows)).folded)
    ledger = L.judged_only(folded)
    alerts = read_output(spark, out, "potential-fraud-alert").select("window_kind", *ALERT_COLUMNS)
    same(alerts, alerts_for(ledger, outputs.specs, threshold=3))
    same(ledger_stream.inventory_output(spark, out), L.inventory_changelog(ledger))
    same(ledger_stream.window_output(spark, out), window_counts_for(ledger, outputs.specs))
    held = ledger_stream.quarantine_output(spark, out).select("partition", "seq", "request", "quantity", "reason")
    same(held, L.quarantine_of(folded))

    # Closed windows leave no state: what is left ends after the partition's stream time.
    left = ledger_stream._state(spark, ckpt, "open", "user_map_key.*").collect()
    clocks = {r.lane: r.time_us for r in ledger_stream._state(spark, ckpt, "stream_time").collect()}
    assert left and all(r.window_us + r.size_us > clocks[r.lane] for r in left)

    # Each file of a topic holds an unbroken, ordered range of its records.
    topics = read_output(spark, out, "topics").filter("topic = 'inventory'")
    for (part,) in topics.select("partition").distinct().collect():
        of = {}
        for r in topics.filter(F.col("partition") == part).select("seq", F.input_file_name().alias("file")).collect():
            of.setdefault(r.file, []).append(r.seq)
        assert all(seqs == sorted(seqs) for seqs in of.values())
        spans = sorted((min(seqs), max(seqs)) for seqs in of.values())
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_a_batch_ledger_continues_from_a_stopped_stream(spark, tmp_path):
    rows = made_up_log()
    seen, later = rows[:250], rows[250:400]

    def start(source, ckpt, out):
        stream = ledger_stream.transactions_stream(spark, source)
        ledger_stream.start_ledger_stream(stream, ckpt, out, ledger_stream.StreamOutputs(specs=[])).awaitTermination()

    ckpt, _ = run_in_phases(spark, tmp_path, seen, [0, 120, len(seen)], start)
    snapshot = ledger_stream.saved_stock(spark, ckpt)
    whole = frame(spark, seen + later)
    first_later = later[0][2]
    same(resume_ledger_of(whole, snapshot).select(*LEDGER_COLUMNS),
         L.stock_ledger(whole).filter(F.col("seq") >= first_later))


def test_state_is_divided_by_cores_and_stays_so(spark, tmp_path):
    rows = made_up_log()
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    allowed = iter(["200", "4"])

    def start(source, ckpt, out):
        spark.conf.set(partitions, wanted := next(allowed))
        stream = ledger_stream.transactions_stream(spark, source)
        ledger_stream.start_ledger_stream(stream, ckpt, out, ledger_stream.StreamOutputs(specs=[])).awaitTermination()
        assert spark.conf.get(partitions) == wanted

    try:
        ckpt, out = run_in_phases(spark, tmp_path, rows, [0, 200, len(rows)], start)
    finally:
        spark.conf.set(partitions, before)
    steps = spark.read.format("state-metadata").load(f"{ckpt}/query")
    assert {r.numPartitions for r in steps.collect()} == {max(16, 2 * spark.sparkContext.defaultParallelism)}
    same(ledger_stream.inventory_output(spark, out), L.inventory_changelog(L.stock_ledger(frame(spark, rows))))


def test_local_checkpoints_are_written_without_shell_commands(spark, tmp_path):
    manager = "spark.sql.streaming.checkpointFileManagerClass"
    with stateful.state_store(spark, str(tmp_path)):
        assert spark.conf.get(manager).endswith(".FileSystemBasedCheckpointFileManager")
        assert spark.conf.get("spark.sql.streaming.checkpoint.fileChecksum.enabled") == "false"
    assert spark.conf.get(manager, None) is None


def test_a_micro_batch_writes_only_the_items_it_changed(spark, tmp_path):
    rows = txn_rows([(k, "ADD", k, k) for k in range(1, 7)]) + txn_rows([(2, "ADD", 5, 9), (2, "SHIPPING", 1, 10)], start_seq=6)

    def start(source, ckpt, out):
        stream = ledger_stream.transactions_stream(spark, source)
        ledger_stream.start_ledger_stream(stream, f"{ckpt}/a", out, ledger_stream.StreamOutputs(specs=[])).awaitTermination()
        updates = ledger_stream.inventory_updates_stream(spark, out)
        ledger_stream.start_inventory_stream(updates, f"{ckpt}/b", out).awaitTermination()

    _, out = run_in_phases(spark, tmp_path, rows, [0, 6, 8], start)
    written = read_output(spark, out, "current-inventory")
    assert [r.key for r in written.filter("batch_id = 1").collect()] == [2]
    same(ledger_stream.current_inventory(spark, out), L.current_inventory(L.inventory_changelog(L.stock_ledger(frame(spark, rows)))))


def test_a_watermark_closes_the_same_windows_in_time_order(spark, tmp_path):
    rows = txn_rows([(i % 3, "SHIPPING", 5, i) for i in range(90)])

    def start(source, ckpt, out):
        stream = ledger_stream.transactions_stream(spark, source)
        ledger_stream.start_ledger_stream(stream, f"{ckpt}/a", out, ledger_stream.StreamOutputs(specs=[W.HOPPING])).awaitTermination()
        updates = ledger_stream.inventory_updates_stream(spark, out)
        ledger_stream.start_watermark_stream(updates, f"{ckpt}/b", out, W.HOPPING).awaitTermination()

    _, out = run_in_phases(spark, tmp_path, rows, [0, 50, 90], start)
    same(read_output(spark, out, "watermark-counts").drop("batch_id"), ledger_stream.window_output(spark, out))


def test_a_stream_runs_until_stopped(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    os.mkdir(source)
    query = ledger_stream.start_ledger_stream(
        ledger_stream.transactions_stream(spark, source), str(tmp_path / "ckpt"), out,
        ledger_stream.StreamOutputs(specs=[]), every="0 seconds")
    try:
        for n in range(2):
            frame(spark, txn_rows([(1, "ADD", 1, n)], start_seq=n)).write.mode("append").parquet(source)
            query.processAllAvailable()
            assert query.isActive and ledger_stream.inventory_output(spark, out).count() == n + 1
    finally:
        query.stop()
