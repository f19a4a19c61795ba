"""Documents packed in chunks of some MB.

An operator that compares all texts lets each chunk settle what it can by itself, sends only
what other chunks need to know, and brings the answers back to the chunks.  A packed chunk
takes about a third of its text's size when it moves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.frames import pack_bytes, pack_numbers, slices, stored, unpack_bytes, unpack_numbers
from stockpulse.session import ship_package

# Text in a chunk.
CHUNK_BYTES = 8 << 20
# Documents in a chunk are numbered in the lowest bits of their row number.
ROW_BITS = 20
# Text of the chunks that one task handles.
TASK_BYTES = 64 << 20


def pack_texts(texts: list[bytes | None]) -> bytes:
    """Texts in one compressed string; nulls stay nulls."""
    sizes = pack_numbers(np.array([-1 if t is None else len(t) for t in texts]))
    return len(sizes).to_bytes(8, "little") + sizes + pack_bytes(b"".join([t for t in texts if t]))


def unpack_texts(data: bytes) -> list[bytes | None]:
    at = 8 + int.from_bytes(data[:8], "little")
    sizes = unpack_numbers(data[8:at])
    ends = np.cumsum(np.maximum(sizes, 0)).tolist()
    whole = unpack_bytes(data[at:])
    return [None if n < 0 else whole[end - n:end] for n, end in zip(sizes.tolist(), ends)]


def _pack(batches: Iterable[pa.RecordBatch], prepare: Callable[[bytes | None], bytes | None]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 22
    ids, places, texts, size = [], [], [], 0

    def take() -> pa.RecordBatch:
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        keys = pa.concat_arrays(ids).take(pa.array(order))
        return pa.RecordBatch.from_arrays([
            pa.array([chunk], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            pa.array([pack_numbers(place[order])]), pa.array([pack_texts([texts[i] for i in order])]), pa.array([size], pa.int64()),
        ], names=["chunk", "ids", "places", "texts", "size"])

    for batch in batches:
        for part in slices(batch, "text"):
            for at in range(0, part.num_rows, 1 << 10):
                some = part.slice(at, 1 << 10)
                ids.append(some.column("id"))
                places.append(some.column("place").to_numpy())
                new = [prepare(t) for t in some.column("text").cast(pa.binary()).to_pylist()]
                texts += new
                size += sum(len(t) for t in new if t)
                if size >= CHUNK_BYTES or len(texts) >= (1 << ROW_BITS) - (1 << 10):
                    yield take()
                    chunk += 1
                    ids, places, texts, size = [], [], [], 0
    if texts:
        yield take()


def text_chunks(docs: DataFrame, key: str, text: str, prepare: Callable[[bytes | None], bytes | None]) -> DataFrame:
    """A stored table of chunks: ``chunk``, ``ids``, ``places``, ``texts`` and ``size``.

    ``prepare`` gives the form of a text that is kept.  Documents take precedence by
    ``places``: their key as a whole number, nulls last, then the table's order.  A
    chunk's documents stand in this order; the i-th has the row number
    ``(chunk << ROW_BITS) + i``, which ascends in the table's order across chunks.
    """
    ship_package(docs.sparkSession)
    place = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(F.col(key).alias("id"), place.alias("place"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(partial(_pack, prepare=prepare),
                                  f"chunk long, ids array<{id_type}>, places binary, texts binary, size long"), "chunks")


def with_each_chunk(chunks: DataFrame, found: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``run`` on each chunk and the rows of ``found`` that have its number in ``of``."""
    tasks = chunks.sparkSession.sparkContext.defaultParallelism + (chunks.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    return (
        chunks.repartition(tasks, "chunk").groupBy("chunk")
        .cogroup(found.repartition(tasks, "of").groupBy("of")).applyInArrow(run, schema)
    )
