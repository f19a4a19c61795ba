"""Readers for the Parquet tables a deployment keeps in one folder.

Each table is ``<tables_dir>/<name>.parquet``.  Readers only name the table;
column pruning and filter pushdown happen when the plan is optimised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TXN_EVENTS = "txn_events"
TXN_LOG = "txn_log"
REQUEST_BODIES = "request_bodies"
INVENTORY_SNAPSHOT = "inventory_snapshot"
INVENTORY_SNAPSHOT_HISTORY = "inventory_snapshot_history"
OUTPUT_LOG = "output_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; event times and wire texts are defined in UTC, so the
    session time zone is pinned to UTC first."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed transaction log (one row per record read, copies included)."""
    return read_table(spark, tables_dir, TXN_EVENTS)


def raw_transaction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TXN_LOG)


def request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUEST_BODIES)


def inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INVENTORY_SNAPSHOT)


def inventory_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INVENTORY_SNAPSHOT_HISTORY)


def output_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OUTPUT_LOG)
