"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A text's fingerprint holds, per bit, the majority over the hashes of its word
shingles.  Texts are linked when their fingerprints differ in few bits, and a
document's component is everything it reaches over such links.

The search works on distinct fingerprints, so any number of equal texts costs
one row.  A table of distances alone doesn't say which pairs to look at, so the
fingerprint is cut into blocks: two fingerprints with at most ``d`` differing bits
agree in at least ``blocks - d`` of them, and share the group of that choice of
blocks.  Within a group, the distances of each fingerprint to 24 reference
fingerprints are computed once; a pair whose distances to any reference differ by
more than ``d`` can't be within ``d`` of each other (triangle inequality) and is
discarded, and the survivors are verified bit by bit.  Groups too large for that
are cut again along their remaining bits, which ends because a group's
fingerprints are distinct.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.llm.components import connected_components
from stockpulse.llm.frames import fresh_name, numbered, read_table, stored, with_text_columns
from stockpulse.session import ship_package

PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 24, dtype=np.uint64)
# Fingerprints compared at once within a group.
TABLE_ROWS = 512


def fingerprint(text: str | bytes | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    Words are separated by ASCII white space and lower-cased in A-Z only; a text
    of fewer words than a shingle is one shingle, one without words gives 0.
    """
    raw = text.encode() if isinstance(text, str) else text or b""
    parts = raw.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    if len(parts) <= words:
        spans = [(0, len(joined))]
    else:
        spans = zip([0, *ends], ends[words - 1:])
    digest = xxhash.xxh64_intdigest
    if len(parts) <= words:
        hashes = [digest(joined, 42)]
    else:
        hashes = [digest(joined[a:b - 1], 42) for a, b in spans]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], np.uint64)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(words: int):
    def run(texts: pa.Array) -> list[pa.Array]:
        prints = [fingerprint(t, words) for t in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]
    return run


def with_fingerprint(docs: DataFrame, words: int, text: str = "text", out: str = "fingerprint",
                     drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the SimHash of ``text`` as a signed 64-bit integer column."""
    return with_text_columns(docs, text, partial(_fingerprints, words), [T.StructField(out, T.LongType())], drop)


def _bits(mask: int) -> list[int]:
    return [i for i in range(64) if mask >> i & 1]


def close_links(prints: np.ndarray, free: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` (distinct) within ``distance`` bits.

    ``free`` masks the bits in which they can differ.  Instead of every close
    pair, each fingerprint is linked to the smallest one it reaches.
    """
    if len(prints) > TABLE_ROWS:
        bits = _bits(free)
        for part in np.array_split(bits, distance + 1):
            mask = sum(1 << int(i) for i in part)
            value = prints & np.uint64(mask)
            order = np.argsort(value, kind="stable")
            cuts = np.flatnonzero(np.diff(value[order])) + 1
            for group in np.split(prints[order], cuts):
                if len(group) > 1:
                    yield from close_links(group, free & ~mask, distance)
        return
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    near = np.triu(np.ones((len(prints), len(prints)), bool), 1)
    for column in table.T:
        near &= np.abs(column[:, None] - column) <= distance
    i, j = np.nonzero(near)
    same = np.bitwise_count(prints[i] ^ prints[j]) <= distance
    i, j = i[same], j[same]
    if not len(i):
        return
    label = np.arange(len(prints))
    while True:
        low = np.minimum(label[i], label[j])
        if (label[i] == low).all() and (label[j] == low).all():
            break
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
    moved = np.flatnonzero(label != np.arange(len(prints)))
    yield prints[moved], prints[label[moved]]


def _group_links(batches: Iterable[pa.RecordBatch], masks: list[int], distance: int) -> Iterator[pa.RecordBatch]:
    """Batches of ``(choice, shared, fp)`` sorted by the first two; a group may span batches."""
    def links(choice: int, prints: np.ndarray):
        for a, b in close_links(prints.view(np.uint64), ~masks[choice] & (1 << 64) - 1, distance):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    held: list[np.ndarray] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        choice, shared, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        cuts = np.flatnonzero(np.diff(choice) | (np.diff(shared) != 0)) + 1
        starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(prints)]
        for k, (a, b) in enumerate(zip(starts, ends)):
            if k == 0 and last == (choice[0], shared[0]):
                held.append(prints[:b])
            else:
                if sum(map(len, held)) > 1:
                    yield from links(last[0], np.concatenate(held))
                held = [prints[a:b]]
            last = (choice[a], shared[a])
    if sum(map(len, held)) > 1:
        yield from links(last[0], np.concatenate(held))


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """``(a, b)`` links that connect distinct fingerprints (column ``fp``) within ``distance`` bits."""
    parts = np.array_split(np.arange(64), distance + 3)
    masks = [sum(1 << int(i) for part in some for i in part) for some in combinations(parts, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(signed)])
    rows = (
        prints.select("fp", F.explode(choices).alias("c"))
        .select("c.choice", F.col("fp").bitwiseAND(F.col("c.mask")).alias("shared"), "fp")
        .repartition("choice", "shared").sortWithinPartitions("choice", "shared")
    )
    ship_package(prints.sparkSession)
    return rows.mapInArrow(partial(_group_links, masks=masks, distance=distance), "a long, b long")


def near_duplicates(docs: DataFrame, *, words: int = 5, distance: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (signed integer), ``component``.

    ``component`` is the smallest key among all documents reachable over links of
    fingerprints that differ in at most ``distance`` bits.  Null and wordless texts
    have fingerprint 0 and are linked like any other; a null key never names a
    component unless all keys of it are null.  Repeated rows each keep their row.
    Other columns are ignored; no rows give no rows.
    """
    prints = stored(
        with_fingerprint(docs.select(F.col(key).alias("k"), F.col(text).alias("t")), words, "t", "fp", drop=("t",)),
        "fingerprints",
    )
    first = prints.groupBy("fp").agg(F.min("k").alias("low"))
    roots = connected_components(fingerprint_links(first.select("fp"), distance))
    named = first.join(roots, first.fp == roots.node, "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    lowest = named.groupBy("root").agg(F.min("low").alias("component"))
    labels = stored(named.join(lowest, "root").select("fp", "component"), "components")
    return prints.join(labels, "fp").select(F.col("k").alias(key), F.col("fp").alias("fingerprint"), "component")


def drop_near_duplicates(docs: DataFrame, *, words: int, distance: int, text: str = "text") -> DataFrame:
    """Keep one row of each component, the first in the table, with all its columns.

    Keys play no part, so null and repeated ones are fine.
    """
    row = fresh_name(docs, "_row")
    rows = numbered(docs, row)
    found = near_duplicates(rows, words=words, distance=distance, key=row, text=text)
    dropped = stored(found.filter(F.col(row) != F.col("component")).select(row), "dropped")
    return rows.join(dropped, row, "left_anti").drop(row)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents, on shingles of 3 words within 2 bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=3, distance=2)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
