"""Queries over the sf0.01 tables against their reference SQL in DuckDB."""

import pytest

from compare import assert_same, duck
from stockpulse.plans import ledger_views, wire_jobs
from stockpulse.plans import reference_sql as S


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_current_inventory_stock(spark, sf001, con):
    got = ledger_views.current_inventory(spark, sf001).select("key", "quantity", "item_name", "seq")
    assert_same(got, con, S.CURRENT_STOCK_SQL)


JSON_CASES = [
    ("encode_records", wire_jobs.encode_records, S.ENCODE_RECORDS_SQL),
    ("encode_inventory_updates", wire_jobs.encode_inventory_updates, S.ENCODE_INVENTORY_UPDATES_SQL),
    ("alert_sink", wire_jobs.alert_sink, S.ALERT_SINK_SQL),
]


@pytest.mark.parametrize("name,fn,sql", JSON_CASES, ids=[c[0] for c in JSON_CASES])
def test_encoders_match_reference_sql_as_parsed_json(spark, sf001, con, name, fn, sql):
    assert_same(fn(spark, sf001), con, sql, json_columns=("value",))
