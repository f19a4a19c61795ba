"""Atomic replacement of a snapshot table.

A snapshot folder holds numbered versions, ``v00000001``, ``v00000002``, ...  A
new version is written to a staging folder and then renamed into place; the
rename is atomic on HDFS-like file systems, so readers see either the old or the
new version, never a mix.  Old versions are left for the operator to expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockpulse.sources.sinks import hadoop_path


def _versions(spark: SparkSession, snapshot_dir: str) -> list[str]:
    p, fs = hadoop_path(spark, snapshot_dir)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if n.startswith("v") and n[1:].isdigit())


def latest_snapshot_path(spark: SparkSession, snapshot_dir: str) -> str | None:
    versions = _versions(spark, snapshot_dir)
    return f"{snapshot_dir.rstrip('/')}/{versions[-1]}" if versions else None


def publish_snapshot(df: DataFrame, snapshot_dir: str) -> str:
    """Write ``df`` as the next version of the snapshot; return its path."""
    spark = df.sparkSession
    base = snapshot_dir.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    versions = _versions(spark, base)
    nxt = int(versions[-1][1:]) + 1 if versions else 1
    target = f"{base}/v{nxt:08d}"
    src, fs = hadoop_path(spark, staging)
    dst, _ = hadoop_path(spark, target)
    # A rename onto an existing folder would land inside it.
    if fs.exists(dst) or not fs.rename(src, dst):
        raise RuntimeError(f"could not publish snapshot version {target}")
    return target


def read_latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame | None:
    path = latest_snapshot_path(spark, snapshot_dir)
    return spark.read.parquet(path) if path else None
