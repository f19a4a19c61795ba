"""Plan shape: no row-at-a-time Python, no single-partition stages, pruned scans."""

import re

import pytest
from stockpulse.plans import ledger_views
from stockpulse.plans.detection import ledger_pass
from stockpulse.sources.tables import transactions


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scan_reads_only_needed_columns(spark, sf001):
    df = ledger_views.event_time(spark, sf001)
    plan = physical(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans
    assert all("item_name" not in s for s in scans)


def test_ledger_fold_is_arrow_batched(spark, sf001):
    plan = physical(ledger_pass(transactions(spark, sf001)).ledger)
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def nodes(plan):
    """All nodes of a physical plan, from the top."""
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from nodes(children.apply(i))


def test_full_rows_move_once_and_never_by_item(spark, sf001):
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        plan = ledger_pass(transactions(spark, sf001)).ledger._jdf.queryExecution().executedPlan()
        exchanges = [n for n in nodes(plan) if n.nodeName() == "Exchange"]
        full = [n for n in exchanges if "item_name" in n.output().toString()]
        by_item = [n for n in exchanges if "hashpartitioning(key" in n.outputPartitioning().toString()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(full) == 1 and len(by_item) == 1
    assert re.match(r"hashpartitioning\(partition#\d+, seq#\d+L?,", full[0].outputPartitioning().toString())
    columns = set(re.findall(r"(\w+)#", by_item[0].output().toString()))
    assert columns == {"key", "partition", "seq", "quantity", "request", "state", "extracted_time", "_seed"}
