"""Window assignment, per-record lateness, closing and alerts on made-up logs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import T0_US, frame, model_records, txn_rows
from model import judge as model_judge
from model import windows as model_windows
from pyspark.sql import functions as F

from stockpulse.operators import windows as W
from stockpulse.plans.alert_jobs import alert_episodes_of, window_comparison_of
from stockpulse.plans.detection import alerts_for, ledger_pass

T0_S = T0_US // 10**6


def rejections(times, key=1, partition=0, start_seq=0):
    return txn_rows([(key, "SHIPPING", 10**6, t) for t in times], partition=partition, start_seq=start_seq)


def alerts(spark, rows, specs, flush=False, threshold=10):
    led = ledger_pass(frame(spark, rows)).ledger
    out = alerts_for(led, specs, threshold, flush).collect()
    return sorted((r.window_kind, r.item_id, int(r.window_start.timestamp()) - T0_S, r.rejected_count)
                  + ((r.closed,) if flush else ()) for r in out)


def test_burst_across_a_boundary(spark):
    # 14 rejections of item 200, one per second from 0; a later rejection closes windows.
    rows = rejections(range(14), key=200) + rejections([100], key=999, start_seq=14)
    got = alerts(spark, rows, [W.TUMBLING, W.HOPPING])
    assert ("tumbling", 200, 0, 14) in got
    hop = [g for g in got if g[0] == "hopping" and g[1] == 200]
    assert [(s, n) for _, _, s, n in hop] == [(-10, 10), (-8, 12), (-6, 14), (-4, 14), (-2, 14), (0, 14), (2, 12), (4, 10)]


def test_open_windows_only_when_flushed(spark):
    rows = rejections(range(11), key=155)
    assert alerts(spark, rows, [W.TUMBLING]) == []
    assert alerts(spark, rows, [W.TUMBLING], flush=True) == [("tumbling", 155, 0, 11, False)]


def test_approved_rows_close_nothing(spark):
    rows = rejections(range(10)) + txn_rows([(2, "ADD", 5, 100)], start_seq=10)
    assert alerts(spark, rows, [W.TUMBLING]) == []
    rows += rejections([100], key=3, start_seq=11)
    assert alerts(spark, rows, [W.TUMBLING]) == [("tumbling", 1, 0, 10)]


def test_nine_rejections_do_not_alert(spark):
    rows = rejections(range(9)) + rejections([100], key=3, start_seq=9)
    assert alerts(spark, rows, [W.TUMBLING]) == []


def test_late_row_is_dropped_per_window(spark):
    # item 1 at 25, item 2 at 15: item 2 misses windows that ended by 25.
    rows = rejections([25], key=1) + rejections([15], key=2, start_seq=1) + rejections([200], key=3, start_seq=2)
    led = ledger_pass(frame(spark, rows)).ledger
    w = W.prepare_rejections(led)
    pairs = W.window_pairs(w.rejected, [W.HOPPING]).filter("key = 2 and on_time").collect()
    assert sorted(int(p.window_start.timestamp()) - T0_S for p in pairs) == [6, 8, 10, 12, 14]


def test_tumbling_alerts_are_hopping_alerts(spark):
    rows = rejections(range(0, 30)) + rejections([200], key=9, start_seq=30)
    got = alerts(spark, rows, [W.TUMBLING, W.HOPPING])
    t = {(k, s, n) for kind, k, s, n in got if kind == "tumbling"}
    h = {(k, s, n) for kind, k, s, n in got if kind == "hopping"}
    assert t and t <= h


def test_comparison_and_episodes(spark):
    # 17 rejections from second 11: split 9 + 8 by tumbling windows, caught by hopping ones.
    rows = rejections(range(11, 28), key=7) + rejections([300], key=8, start_seq=17)
    led = ledger_pass(frame(spark, rows)).ledger
    cmp = {r.key: r for r in window_comparison_of(led).collect()}
    assert cmp[7].caught_by == "hopping_only" and cmp[7].t_alerts == 0 and cmp[7].h_alerts > 0
    assert cmp[8].caught_by == "neither"
    eps = alert_episodes_of(alerts_for(led, [W.HOPPING])).collect()
    assert len(eps) == 1 and eps[0].alerts == cmp[7].h_alerts


# A key always lives in one log partition (here: key % 2).
times_st = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 90)), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None)
@given(times_st)
def test_windows_match_sequential_model(spark, events):
    rows = []
    for i, (key, t) in enumerate(events):
        rows += rejections([t], key=key, partition=key % 2, start_seq=i)
    judged = model_judge(model_records(rows))
    for spec, flush in ((W.TUMBLING, False), (W.HOPPING, False), (W.HOPPING, True)):
        expected = model_windows(judged, spec.size_s, spec.hop_s, threshold=3, flush=flush)
        got = alerts(spark, rows, [spec], flush=flush, threshold=3)
        got_map = {(k, s + T0_S): (n, g[4] if flush else True) for g in got for (_, k, s, n) in [g[:4]]}
        exp_map = {k: (n, c if flush else True) for k, (n, c) in expected.items()}
        assert got_map == exp_map


def test_tallies_equal_the_expanded_windows(spark):
    import random

    rng = random.Random(5)
    specs = [W.TUMBLING, W.HOPPING, W.WindowSpec("uneven", 7, 3, 2, 1), W.WindowSpec("gaps", 3, 5)]
    rows = []
    for i in range(200):
        t = rng.choice([0, 1, rng.uniform(0, 9), 1000 + rng.randrange(40), 1000 + rng.uniform(0, 40)])
        rows.append((0, i, 1, float(t), float(t) + rng.choice([0, 1, 2, 10, 22, 60, rng.uniform(0, 30)])))
    d = spark.createDataFrame(rows, "partition int, seq long, key long, e double, s double").selectExpr(
        "partition", "seq", "key", "timestamp_micros(bigint(e * 1e6)) event_time",
        "timestamp_micros(bigint(s * 1e6)) stream_time")
    expanded = W.window_pairs(d, specs).groupBy("window_kind", "seq").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(~F.col("on_time"), 1)).alias("late"))
    got = W.window_tallies(d, specs).select("window_kind", "seq", "pairs", "late")
    assert sorted(got.collect()) == sorted(expanded.collect())
