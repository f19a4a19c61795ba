"""Ledger rules on small made-up logs, checked against a sequential model."""

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import bursts, frame, model_records, txn_rows
from model import judge as model_judge
from stockpulse.operators import ledger as L
from stockpulse.plans.detection import ledger_pass


def run_ledger(spark, rows):
    led = ledger_pass(frame(spark, rows)).ledger
    return sorted(led.select("partition", "seq", "key", "state", "stock_after").collect())


def verdicts(spark, rows):
    return "".join(r.state[0] for r in sorted(run_ledger(spark, rows), key=lambda r: r.seq))


# Sample request sequences and expected verdicts and final stock.
SAMPLES = [
    ("+1000 -200 -100 -5200", "AAAR", 700),
    ("+100 -102", "AR", 100),
    ("+40 -200 -45 -40 +50 -40 -30 -140 -50", "ARRAAARRR", 10),
    ("+100 -50 -102 -20 -110 -120 -80 -90 -122 -44 -55", "AARARRRRRRR", 30),
    ("-100 -50 -102 -20 -110 -120 -80 -90 -122 -44 -55", "RRRRRRRRRRR", 0),
    ("+5 -5 -1", "AAR", 0),
    ("+5 -9 -3", "ARA", 2),
    ("-0", "A", 0),
    ("+-3 -0", "AR", -3),
]


@pytest.mark.parametrize("spec,expected,final", SAMPLES)
def test_sample_sequences(spark, spec, expected, final):
    rows = txn_rows([(1, req, q, i) for i, (req, q) in enumerate(bursts(1, spec))])
    out = run_ledger(spark, rows)
    assert "".join(r.state[0] for r in sorted(out, key=lambda r: r.seq)) == expected
    assert max(out, key=lambda r: r.seq).stock_after == final


def test_null_quantities_and_requests(spark):
    rows = txn_rows([
        (1, "ADD", None, 0),  # adds nothing, approved
        (1, "SHIPPING", None, 1),  # quarantined: no row, nothing changes
        (1, "ADD", 5, 2),
        (1, None, 3, 3, "REJECTED"),  # unknown request keeps its incoming state
        (1, "add", 3, 4, "CREATED"),  # request text is case-sensitive here
        (None, "ADD", 7, 5),  # null key: no ledger row
    ])
    lp = ledger_pass(frame(spark, rows))
    out = sorted(lp.ledger.select("seq", "state", "stock_after").collect())
    assert [(r.seq, r.state, r.stock_after) for r in out] == [
        (0, "APPROVED", 0), (2, "APPROVED", 5), (3, "REJECTED", 5), (4, "CREATED", 5),
    ]
    assert [r.seq for r in lp.quarantine.collect()] == [1]


def test_stock_out_of_range_is_quarantined(spark):
    most = (1 << 63) - 1
    rows = txn_rows([(1, "ADD", most, 0), (1, "ADD", 1, 1), (1, "SHIPPING", 5, 2), (1, "SHIPPING", None, 3)])
    lp = ledger_pass(frame(spark, rows))
    assert [(r.seq, r.stock_after) for r in sorted(lp.ledger.select("seq", "stock_after").collect())] == [
        (0, most), (2, most - 5)]
    assert {r.seq: r.reason for r in lp.quarantine.collect()} == {
        1: "stock_out_of_range", 3: "shipping_without_quantity"}


def test_differing_copies_keep_verdict_and_payload_of_one_record(spark):
    rows = txn_rows([(1, "ADD", 9, 0), (1, "ADD", 5, 0)])
    # Both read at offset 0; the smaller quantity comes first.
    first, second = rows[0], rows[1][:2] + (0,) + rows[1][3:4] + ("kept",) + rows[1][5:]
    got = ledger_pass(frame(spark, [first, second])).ledger.collect()
    assert [(r.quantity, r.stock_after, r.item_name) for r in got] == [(5, 5, "kept")]


def test_copies_count_once(spark):
    rows = txn_rows([(1, "ADD", 5, 0), (1, "SHIPPING", 4, 1)])
    rows = rows + [rows[1]]  # the same record read twice
    out = run_ledger(spark, rows)
    assert [(r.seq, r.stock_after) for r in out] == [(0, 5), (1, 1)]


def test_partition_time_fallback_and_running_event_time(spark):
    rows = [
        *txn_rows([(1, "ADD", 1, 25)], partition=0, start_seq=0),
        *txn_rows([(1, "SHIPPING", 5, 5)], partition=0, start_seq=1),
        *txn_rows([(2, "SHIPPING", 5, None)], partition=0, start_seq=2),
        *txn_rows([(3, "SHIPPING", 5, None)], partition=1, start_seq=0),  # nothing before: dropped
    ]
    led = ledger_pass(frame(spark, rows)).ledger
    got = {(r.partition, r.seq): r for r in led.collect()}
    assert (1, 0) not in got
    assert got[(0, 1)].event_time == got[(0, 0)].txn_time  # running max per key
    assert got[(0, 1)].txn_time < got[(0, 1)].event_time
    assert got[(0, 2)].extracted_time == got[(0, 0)].txn_time  # partition fallback


def test_changelog_takes_row_fields_even_when_rejected(spark):
    rows = txn_rows([(1, "ADD", 5, 0), (1, "SHIPPING", 9, 1)])
    rows[1] = rows[1][:4] + ("renamed",) + rows[1][5:]
    cl = L.inventory_changelog(ledger_pass(frame(spark, rows)).ledger)
    last = cl.filter("seq = 1").collect()[0]
    assert last.item_name == "renamed" and last.quantity == 5
    assert last.latest_transaction.state == "REJECTED"


def test_seeded_fold_continues_from_saved_stock(spark):
    rows = txn_rows([(1, "SHIPPING", 4, 0), (2, "SHIPPING", 4, 1)])
    seeds = spark.createDataFrame([(1, 10, None)], "key long, stock long, event_time timestamp")
    led = ledger_pass(frame(spark, rows), seeds=seeds).ledger
    got = {r.key: (r.state, r.stock_after) for r in led.collect()}
    assert got == {1: ("APPROVED", 6), 2: ("REJECTED", 0)}


request_st = st.sampled_from(["ADD", "SHIPPING", "SHIPPING", None, "other"])
row_st = st.tuples(
    st.one_of(st.none(), st.integers(1, 3)), request_st, st.one_of(st.none(), st.integers(-5, 30)),
    st.one_of(st.none(), st.integers(0, 120)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row_st, min_size=1, max_size=40))
def test_matches_sequential_model(spark, specs):
    rows = []
    for i, (key, req, q, t) in enumerate(specs):
        # A key always lives in one log partition (here: key % 2; null keys in 0).
        rows += txn_rows([(key, req, q, t)], partition=(key or 0) % 2, start_seq=i)
    expected = [(r["partition"], r["seq"], r["key"], r["state"], r["stock_after"])
                for r in model_judge(model_records(rows))]
    got = [(r.partition, r.seq, r.key, r.state, r.stock_after) for r in run_ledger(spark, rows)]
    assert sorted(got) == sorted(expected)


def test_generic_keyed_fold_equals_ledger_stock(spark):
    rows = txn_rows([(1, "ADD", 5, 0), (1, "SHIPPING", 9, 1), (1, "SHIPPING", 3, 2), (2, "ADD", 1, 3)])
    d = L.judgeable_rows(L.with_extracted_time(frame(spark, rows)))
    from pyspark.sql import types as T
    folded = L.keyed_fold(d, L.stock_step, lambda k: 0, T.LongType(), columns=("request", "quantity"))
    assert sorted((r.key, r.seq, r.state) for r in folded.collect()) == [(1, 0, 5), (1, 1, 5), (1, 2, 2), (2, 3, 1)]


def test_segmented_fold_equals_full_fold(spark):
    import random

    from stockpulse.plans.ledger_views import segmented_ledger_of

    rng = random.Random(3)
    specs = []
    for i in range(300):
        key = rng.choice([1, 1, 1, 2, 3])  # one hot item
        req = rng.choice(["ADD", "SHIPPING", "SHIPPING"])
        specs.append((key, req, rng.choice([1, 4, 9, 30]), i))
    rows = []
    for i, sp in enumerate(specs):
        rows += txn_rows([sp], partition=sp[0] % 2, start_seq=i)
    full = ledger_pass(frame(spark, rows)).ledger
    # Complete snapshots at offsets 99 and 199: each item's stock as of that offset.
    snaps = []
    for cut in (99, 199):
        for r in full.filter(f"seq <= {cut}").groupBy("key", "partition").agg(
            F.max_by("stock_after", "seq").alias("q"), F.max("txn_time").alias("t")
        ).collect():
            snaps.append((r.key, r.partition, cut, r.q, r.t))
    snap_df = spark.createDataFrame(
        snaps, "item_id long, partition int, committed_seq long, quantity long, last_update timestamp")
    seg = segmented_ledger_of(frame(spark, rows), snap_df)
    cols = ["partition", "seq", "key", "state", "stock_after"]
    assert seg.count() == full.count()
    assert seg.select(*cols).exceptAll(full.select(*cols)).count() == 0


def test_segment_boundaries(spark):
    from stockpulse.plans.ledger_views import segments_from_snapshots

    rows = txn_rows([(1, "ADD", 1, t) for t in range(6)], partition=0) + \
        txn_rows([(2, "ADD", 1, 0)], partition=1, start_seq=3)
    snaps = spark.createDataFrame([(1, 0, 1), (1, 0, 4), (2, 1, 9)], "item_id long, partition int, committed_seq long")
    got = segments_from_snapshots(frame(spark, rows), snaps)
    seg = {(r.partition, r.seq): r.segment for r in got.collect()}
    # Offsets 1 and 4 split partition 0: seq <= 1 | 2..4 | 5; partition 1 has no offset below 3.
    assert seg == {(0, 0): -1, (0, 1): -1, (0, 2): 1, (0, 3): 1, (0, 4): 1, (0, 5): 4, (1, 3): -1}
