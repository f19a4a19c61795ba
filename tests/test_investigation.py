"""Reports on incidents, resends, saved stocks and requests, over small made-up tables."""

import datetime as dt
import json
import random

import model
from helpers import at, frame, model_records, txn_rows
from pyspark.sql import functions as F

from stockpulse.functions.wire import time_from_text
from stockpulse.plans import investigation
from stockpulse.plans.alert_jobs import alert_episodes_of
from stockpulse.plans.detection import alerts_for, ledger_pass, topic_records
from stockpulse.operators import windows as W
from stockpulse.operators.ledger import inventory_changelog


def test_incident_lists_counted_rejections_only(spark):
    # Twelve refused shipments within a burst, one long before, and one that arrives too late.
    specs = [(1, "ADD", 5, 0), (1, "SHIPPING", 9, 1)]
    specs += [(1, "SHIPPING", 10 + i, 100 + i) for i in range(12)]
    specs += [(2, "SHIPPING", 1, 300), (2, "SHIPPING", 1, 110)]
    got = investigation.incident_transactions_of(frame(spark, txn_rows(specs))).collect()
    assert sorted(r.seq for r in got) == list(range(2, 14))
    assert {(r.item_id, r.stock_after) for r in got} == {(1, 5)}
    assert len({(r.episode_start, r.episode_end) for r in got}) == 1


def test_incidents_cover_their_peak(spark):
    specs = [(k, "SHIPPING", 3, 7 * i + k + 60 * (i // 15)) for i in range(60) for k in (1, 2)]
    txn = frame(spark, txn_rows(specs + [(3, "SHIPPING", 1, 9000)]))
    members = investigation.incident_transactions_of(txn, threshold=2).groupBy("item_id", "episode_start").count()
    episodes = alert_episodes_of(alerts_for(ledger_pass(txn).ledger, [W.HOPPING], threshold=2))
    joined = episodes.join(members, ["item_id", "episode_start"], "left").collect()
    assert joined and all(r["count"] >= r.peak for r in joined)
    assert len(joined) == members.count()


def test_resends_change_stock(spark):
    rows = txn_rows([(1, "ADD", 5, 0), (1, "ADD", 5, 0), (1, "SHIPPING", 8, 1), (1, "SHIPPING", 8, 1),
                     (2, "ADD", None, None), (2, "ADD", 4, 2), (None, "ADD", 1, 3), (None, "ADD", 1, 3)])
    rows.append(rows[0])  # read twice: the same record, not a resend
    got = {r.key: tuple(r)[1:] for r in investigation.resend_impact_of(frame(spark, rows)).collect()}
    # With the resent ADD, 10 - 8 leaves 2 and one refusal; without, 5 can't cover 8.
    assert got == {1: (2, 2, 5, 1, 1), 2: (0, 4, 4, 0, 0)}


def test_audit_equals_replay_of_each_segment(spark):
    specs = [(1 + i % 3, "ADD" if i % 4 else "SHIPPING", (i * 7) % 11, None if i % 9 == 5 else i) for i in range(90)]
    rows = txn_rows(specs)
    saves = [(1, 10, 4), (1, 40, 9), (1, 40, 9), (1, 70, 0), (2, 30, 2), (4, 5, 8)]
    got = investigation.snapshot_history_audit_of(
        frame(spark, rows), spark.createDataFrame(saves, "item_id long, committed_seq long, quantity long"))
    expected = set()
    for item in (1, 2, 4):
        own = sorted({s for s in saves if s[0] == item})
        for i, (_, offset, quantity) in enumerate(own):
            following = own[i + 1] if i + 1 < len(own) else None
            stock, judged, rejected = quantity, 0, 0
            for r in model_records(rows):
                if r["key"] != item or r["seq"] <= offset or (following and r["seq"] > following[1]):
                    continue
                judged += 1
                if r["request"] == "ADD":
                    stock += r["quantity"]
                elif stock >= r["quantity"]:
                    stock -= r["quantity"]
                else:
                    rejected += 1
            after = following and following[2]
            expected.add((item, offset, quantity, judged, rejected, stock, after, None if after is None else stock - after))
    assert {tuple(r) for r in got.collect()} == expected


def _request(item, quantity, kind="ADD", price=1.0):
    return {"itemId": item, "itemName": "made up", "quantity": quantity, "price": price, "requestState": kind}


def test_broker_time_tells_half_of_day(spark):
    cases = [("03-02-2024 01:30:00", 14, 13), ("03-02-2024 01:30:00", 3, 1), ("03-02-2024 12:00:00", 11, 12),
             ("03-02-2024 12:00:00", 6, 0), ("03-02-2024 00:10:00", 13, 0), ("03-02-2024 13:10:00", 1, 13)]
    rows = [(text, dt.datetime(2024, 2, 3, near, tzinfo=dt.timezone.utc), hour) for text, near, hour in cases]
    d = spark.createDataFrame(rows, "text string, near timestamp, expected int")
    assert d.filter(F.hour(time_from_text(F.col("text"), near=F.col("near"))) != F.col("expected")).count() == 0


def test_topics_hold_updates_rejections_and_alerts(spark):
    txn = frame(spark, txn_rows([(1, "SHIPPING", 1, i) for i in range(12)] + [(1, "ADD", 1, 50), (1, "SHIPPING", 9, 60)]))
    ledger = ledger_pass(txn).ledger
    records = topic_records(inventory_changelog(ledger), alerts_for(ledger, [W.TUMBLING])).collect()
    judged = model.judge(model_records([tuple(r) for r in txn.collect()]))
    of = {t: [r for r in records if r.topic == t] for t in ("inventory", "rejected-transactions", "potential-fraud-alert")}
    assert len(of["inventory"]) == len(judged)
    assert len(of["rejected-transactions"]) == sum(r["state"] == "REJECTED" for r in judged)
    (alert,) = of["potential-fraud-alert"]
    assert json.loads(bytes(alert.value).decode())["rejectedTransactionCount"] == 12 and alert.seq is None


def _mixed_log(seed, n=400):
    r = random.Random(seed)
    return txn_rows([(r.randrange(5), r.choice(["ADD", "SHIPPING", "SHIPPING", None]), r.choice([None, *range(-2, 30)]),
                      None if r.random() < 0.1 else i + r.randrange(-40, 40) + 100) for i in range(n)])


def test_verdicts_in_time_order(spark):
    rows = _mixed_log(1)
    judged = {r["seq"]: r for r in model.judge(model_records(rows))}
    by_time = sorted(judged.values(), key=lambda r: (r["extracted_time"], r["seq"]))
    again = [dict(r, seq=i, was=r["seq"], txn_time=r["extracted_time"], partition=0) for i, r in enumerate(by_time)]
    expected = {r["was"]: (judged[r["was"]]["state"], judged[r["was"]]["stock_after"], r["state"], r["stock_after"])
                for r in model.judge(again) if r["state"] != judged[r["was"]]["state"]}
    got = investigation.late_stock_verdicts_of(frame(spark, rows + rows[:9])).collect()
    assert expected and {r.seq: (r.state, r.stock_after, r.state_in_order, r.stock_in_order) for r in got} == expected
    in_order = txn_rows([(1, "SHIPPING", 3, 1), (1, "ADD", 5, 2), (1, "SHIPPING", 3, 2)])
    assert investigation.late_stock_verdicts_of(frame(spark, in_order)).count() == 0


def test_opening_stock_meets_demand(spark, monkeypatch):
    monkeypatch.setattr(investigation, "OFFSETS_PER_RUN", 16)
    rows = _mixed_log(2)
    txn = frame(spark, rows)
    fraud = {r.seq for r in investigation.incident_transactions_of(txn, threshold=4).collect()}
    judged = model.judge(model_records(rows))
    got = {r.key: r for r in investigation.restock_plan_of(txn, threshold=4).collect()}
    assert fraud and set(got) == {r["key"] for r in judged}

    def refusals(demand, opening):
        first = dict(demand[0], seq=-1, request="ADD", quantity=opening) if demand else None
        return [r for r in model.judge([first, *demand] if demand else []) if r["state"] == "REJECTED"]

    for key, plan in got.items():
        mine = [r for r in judged if r["key"] == key]
        demand = [dict(r, txn_time=r["extracted_time"], state=None) for r in mine if r["seq"] not in fraud]
        refused = refusals(demand, 0)
        assert (plan.refused, plan.refused_qty) == (len(refused), sum(r["quantity"] for r in refused))
        assert plan.final_stock == mine[-1]["stock_after"] and (plan.needed == 0) == (plan.refused == 0)
        assert not refusals(demand, plan.needed) and (plan.needed == 0 or refusals(demand, plan.needed - 1))
    assert investigation.restock_plan_of(txn.limit(0)).count() == 0


def test_bursts_wherever_they_start(spark):
    r = random.Random(5)
    specs, t = [], 3590  # across the edge of a block of time
    for _ in range(500):
        t += r.choice([0, 1, 2, 3, 3, 9, 25])
        specs.append((r.randrange(3), "SHIPPING", 5, t - (30 if r.random() < 0.1 else 0)))
    rows = txn_rows(specs)
    judged = model.judge(model_records(rows))
    alerts = {kind: model.windows(judged, 20, hop, threshold=4) for kind, hop in (("t", 20), ("h", 2))}
    expected = set()
    for key in range(3):
        times = sorted(x["event_time"] for x in judged if x["key"] == key)
        runs = []
        for start in times:
            inside = [u for u in times if start <= u < start + 20_000_000]
            if len(inside) < 4:
                continue
            if runs and start < runs[-1][1]:
                runs[-1][1:] = start + 20_000_000, max(runs[-1][2], len(inside))
            else:
                runs.append([start, start + 20_000_000, len(inside)])
        for first, end, peak in runs:
            own = [u for u in times if first <= u < end]
            caught = [sum(k == key and any(w * 10**6 <= u < (w + 20) * 10**6 for u in own) for k, w in alerts[kind]) for kind in "th"]
            expected.add((key, first, own[-1], len(own), peak, *caught))
    got = investigation.bursts_of(frame(spark, rows), threshold=4)
    found = {(x[0], x[1], x[2], *x[3:]) for x in got.select(
        "item_id", F.unix_micros("first_time"), F.unix_micros("last_time"), "rejections", "peak", "t_alerts", "h_alerts").collect()}
    assert len(expected) > 5 and found == expected
    assert sum(x[5] for x in found) == len(alerts["t"]) and sum(x[6] for x in found) == len(alerts["h"])
