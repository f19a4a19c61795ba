"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.session import new_work_dir, ship_package

# Text handled at once inside a task.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Every later use reads the same rows, a lost executor costs no recomputation,
    and the planner knows the table's size when it chooses join strategies.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique number per row in the column ``name``, in the table's order.

    It is written once, so all later uses see the same numbers.  Numbers given while
    reading would not do: Spark cuts files into splits by the cores it has at that
    moment, and a second read may number the same row differently.
    """
    path = new_work_dir(df.sparkSession, "numbered")
    rows = df.withColumn(name, F.monotonically_increasing_id())
    rows.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text each."""
    n = batch.num_rows
    if n == 0:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), n]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress whole numbers, all their lowest bytes first: small ones then take little space."""
    data = np.asarray(numbers).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return pack_bytes(data)


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(unpack_bytes(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def pack_bytes(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack_bytes(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _extend(batches: Iterable[pa.RecordBatch], make, source: str, fields: list[str],
            keep: list[str]) -> Iterator[pa.RecordBatch]:
    fn = make()
    for batch in batches:
        for part in slices(batch, source):
            made = fn(part.column(source))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + list(made), names=[*keep, *fields])


def with_text_columns(df: DataFrame, source: str, make: Callable[[], Callable], fields: list[T.StructField],
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """Add columns computed from the text column ``source`` in Arrow batches.

    ``make()`` runs once per task and returns the function from an Arrow text
    array to one Arrow array per field.  Columns in ``drop`` are left out; a
    column of ``df`` that has the name of a new one is replaced.
    """
    names = [f.name for f in fields]
    keep = [c for c in df.columns if c not in names and c not in drop]
    rows = df.select(*{c: None for c in [*keep, source]})
    schema = T.StructType([df.schema[c] for c in keep] + fields)
    ship_package(df.sparkSession)
    return rows.mapInArrow(partial(_extend, make=make, source=source, fields=names, keep=keep), schema)


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null keys equal each other; the keys appear once."""
    names = {c: f"_right_{c}" for c in keys}
    right = right.withColumnsRenamed(names)
    same = F.lit(True)
    for c, other in names.items():
        same = same & F.col(c).eqNullSafe(F.col(other))
    joined = left.join(right, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*names.values())
