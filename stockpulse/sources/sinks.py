"""Append-only, idempotent table outputs.

An output is a folder of batches, ``<out_dir>/<name>/batch_id=<id>``.  A batch
is written once: when its folder already holds a committed write (``_SUCCESS``)
the write is skipped, so replaying a batch - a rerun of the same input, or a
streaming micro-batch retried after a failure - leaves exactly one copy.  A
batch folder without a commit marker is the leftover of a failed attempt of that
same batch and is rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def batch_path(out_dir: str, name: str, batch_id: str | int) -> str:
    return f"{out_dir.rstrip('/')}/{name}/batch_id={batch_id}"


def run_id(spark: SparkSession, tables_dir: str, tables: tuple[str, ...], *settings) -> str:
    """A batch id that stands for one job with its settings on the present input.

    The input is told by the names, sizes and times of the tables' files.  A rerun
    gets the same id and writes nothing twice; new input or other settings get a
    batch of their own.
    """
    seen = [repr(settings)]
    for table in tables:
        path, fs = hadoop_path(spark, f"{tables_dir.rstrip('/')}/{table}.parquet")
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "run-" + hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:16]


def write_batch(df: DataFrame, out_dir: str, name: str, batch_id: str | int = 0,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as batch ``batch_id`` of output ``name`` unless already committed.

    Returns the batch as written, also if it has no rows.  ``partition_by`` splits
    it into sub-folders by those columns, so one write can hold several outputs and
    each reader prunes to its own part.  The id must stand for what is written: see
    :func:`run_id`.
    """
    path = batch_path(out_dir, name, batch_id)
    if not is_committed(df.sparkSession, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All committed batches of an output (with a ``batch_id`` column)."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
