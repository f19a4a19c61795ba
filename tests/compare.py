"""Multiset comparison of a Spark result with a DuckDB result, through Arrow."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import duckdb

TABLES = ["txn_events", "txn_log", "request_bodies", "inventory_snapshot", "output_log", "events"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 10**6 + delta.microseconds
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    return v


def _json(v):
    if v is None:
        return None
    return json.dumps(json.loads(bytes(v).decode()), sort_keys=True)


def rows_of(table, columns: list[str], json_columns: tuple[str, ...] = ()) -> list[tuple]:
    cols = [table.column(c).to_pylist() for c in columns]
    conv = [(_json if c in json_columns else _value) for c in columns]
    return sorted((tuple(f(v) for f, v in zip(conv, row)) for row in zip(*cols)), key=repr)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, json_columns: tuple[str, ...] = ()):
    exp = con.sql(sql).to_arrow_table()
    cols = columns or list(exp.column_names)
    got = spark_df.select(*cols).toArrow()
    got_rows = rows_of(got, cols, json_columns)
    exp_rows = rows_of(exp, cols, json_columns)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    assert got_rows == exp_rows
