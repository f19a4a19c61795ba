"""Remove repeated blocks of lines by content-defined chunks.

A hash rolls over each line and the one before.  Spark counts these pairs over the whole
corpus, and a boundary stands wherever the count changes: where a copied block meets lines
that are its own, or where some copies end and others go on.  Boundaries thus follow from
the lines alone, wherever a block stands and whatever surrounds it.  Chunks of two or more
lines between them are compared byte by byte, and all but the first of equal ones go.
Neighbouring chunks share the line between them, so a copied block goes from its first line
to its last.

Lines that repeat for good reasons stay: single ones, and chunks with little text, such as
the end of a function and the blank lines after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.chunks import ROW_BITS, text_chunks, unpack_texts, with_each_chunk
from stockpulse.llm.frames import read_table, stored, unpack_numbers

MIX = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(lines: list[bytes]) -> np.ndarray:
    """A hash of each line but the first together with the one before it."""
    h = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in lines), np.uint64, len(lines))
    both = (h[:-1] ^ (h[:-1] >> np.uint64(29))) * MIX + h[1:]
    return (both ^ (both >> np.uint64(32))).view(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of lines stands in each chunk."""
    for batch in batches:
        for chunk, texts in zip(batch.column("chunk").to_pylist(), batch.column("texts").to_pylist()):
            found = [rolling_hashes(t.split(b"\n")) for t in unpack_texts(texts) if t and b"\n" in t]
            if found:
                pairs, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk)), pa.array(pairs), pa.array(n)],
                                                 names=["of", "pair", "n"])


BLOCKS = pa.schema([("place", pa.int64()), ("row", pa.int64()), ("line", pa.int64()), ("stop", pa.int64()), ("block", pa.binary())])


def _blocks(chunks: pa.Table, pairs: pa.Table, smallest: int) -> pa.Table:
    """A chunk's blocks of lines that may stand elsewhere too.

    The first of equal blocks has its text; the others are settled here and have none.
    """
    known, counts = (pairs.column(c).to_numpy() for c in ("pair", "n"))
    order = np.argsort(known)
    known, counts = known[order], counts[order]
    chunk = chunks.column("chunk")[0].as_py()
    places = unpack_numbers(chunks.column("places")[0].as_py())
    seen, out = set(), []
    for i, text in enumerate(unpack_texts(chunks.column("texts")[0].as_py()) if len(known) else []):
        if not text or b"\n" not in text:
            continue
        lines = text.split(b"\n")
        hashes = rolling_hashes(lines)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        n = np.where(known[at] == hashes, counts[at], 0)
        starts = np.flatnonzero(np.diff(n, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(n)]):
            if n[a]:
                block = lines[a:b + 1]
                if sum(len(x.strip()) for x in block) >= smallest and sum(bool(x.strip()) for x in block) > 1:
                    block = b"\n".join(block)
                    out.append((places[i], (chunk << ROW_BITS) + i, a, b + 1, None if block in seen else block))
                    seen.add(block)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), BLOCKS.types)], schema=BLOCKS) if out else BLOCKS.empty_table()


def repeated_blocks(chunks: DataFrame, smallest: int) -> DataFrame:
    """``(row, line, stop)`` of every block of lines that also stands earlier."""
    counted = stored(chunks.select("chunk", "texts").mapInArrow(_count, "of long, pair long, n long"), "line-pairs")
    several = counted.groupBy("pair").agg(F.sum("n").alias("n")).filter("n > 1")
    pairs = counted.select("of", "pair").join(several, "pair")

    def run(mine: pa.Table, found: pa.Table) -> pa.Table:
        return _blocks(mine, found, smallest)

    blocks = stored(with_each_chunk(chunks.select("chunk", "places", "texts", "size"), pairs, run,
                                    "place long, row long, line long, stop long, block binary"), "line-blocks")
    place = F.struct("place", "row", "line")
    sent = blocks.filter("block is not null")
    first = sent.groupBy("block").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written first, they meet their copies in a plain join, which splits a hot block over tasks.
    later = sent.join(stored(first, "first-blocks"), "block").filter(place > F.col("first"))
    return blocks.filter("block is null").unionByName(later.drop("first")).select("row", "line", "stop")


def _cut(chunks: pa.Table, spans: pa.Table) -> pa.Table:
    """A chunk's documents without the lines in ``spans``."""
    drop: dict[int, set[int]] = {}
    for row, line, stop in zip(*(spans.column(c).to_pylist() for c in ("row", "line", "stop"))):
        drop.setdefault(row & ((1 << ROW_BITS) - 1), set()).update(range(line, stop))
    total, removed, kept = [], [], []
    for i, text in enumerate(unpack_texts(chunks.column("texts")[0].as_py())):
        total.append(text.count(b"\n") + 1 if text else 0)
        gone = drop.get(i, ())
        removed.append(len(gone))
        if gone:
            text = b"\n".join([x for n, x in enumerate(text.split(b"\n")) if n not in gone])
        kept.append(text)
    return pa.table([chunks.column("ids").combine_chunks().flatten(), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_lines", "n_removed", "text"])


def _whole(text: bytes | None) -> bytes | None:
    return text


def remove_repeated_lines(docs: DataFrame, *, smallest: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_lines``, ``n_removed`` and the remaining ``text``.

    Blocks of lines that stand earlier, by key and position, are removed; the first
    occurrence of a line always stays.  A block has two lines or more that aren't blank
    and at least ``smallest`` bytes, white space around lines not counted.  Documents with
    one key follow the table's order, and null keys come last.  Null texts stay null with
    no lines.
    """
    chunks = text_chunks(docs, key, text, _whole)
    blocks = repeated_blocks(chunks, smallest).withColumn("of", F.shiftright("row", ROW_BITS))
    id_type = docs.schema[key].dataType.simpleString()
    return with_each_chunk(chunks.select("chunk", "ids", "texts", "size"), blocks, _cut,
                           f"id {id_type}, n_lines long, n_removed long, text string").withColumnRenamed("id", key)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that stand in an earlier one."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
