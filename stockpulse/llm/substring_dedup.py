"""Remove passages that already stand elsewhere, by super-k-mer partitioning.

A window is ``length`` consecutive words.  Each window has a minimiser, the
smallest hash among its runs of ``seed`` words, and equal windows have equal
minimisers.  Consecutive windows that share theirs travel to its bucket as one
packed string, which is far shorter than the windows themselves.  A bucket sorts
its windows, and every window but the first of its kind is a repeat.

Texts are handled in chunks of some MB.  A chunk settles the repeats among its own texts,
so a passage that very many documents share reaches its bucket once per chunk.  Chunks
then compare their minimisers, a few bytes each, and send only the windows whose minimiser
another chunk has too: no other window can be a repeat.  Hashes only sort: windows count
as equal after their words have been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.chunks import ROW_BITS, text_chunks, unpack_texts, with_each_chunk
from stockpulse.llm.frames import pack_bytes, pack_numbers, read_table, stored, unpack_bytes, unpack_numbers

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x2545F4914F6CDD1D
# Text whose minimisers, and minimisers whose windows, meet in one bucket.
BUCKET_BYTES = 256 << 20
BUCKET_RUNS = 100_000
# Words hashed at once.
STEP_WORDS = 1 << 17

_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < size:
        size = 1 << max(20, (size - 1).bit_length())
        both = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            both.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def run_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """Hash of the bytes of each run of ``words`` words, from running sums over the text."""
    n = max(len(starts) - words + 1, 0)
    out = np.empty(n, np.uint64)
    for at in range(0, n, STEP_WORDS):
        left, right = starts[at:min(at + STEP_WORDS, n)], ends[at + words - 1:min(at + STEP_WORDS, n) + words - 1]
        begin, size = left[0], int(right[-1] - left[0])
        power, inverse = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(text[begin:begin + size] * power[:size], out=sums[1:])
        out[at:at + STEP_WORDS] = (sums[right - begin] - sums[left - begin]) * inverse[left - begin]
    return (out ^ (out >> np.uint64(31))) * MIX


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def repeats(text: bytes, hashes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each window, in order of precedence: whether one of the same bytes precedes it."""
    found = np.zeros(len(hashes), bool)
    open_ = np.argsort(hashes)
    while len(open_) > 1:
        h = hashes[open_]
        new = np.concatenate([[True], h[1:] != h[:-1]])
        groups = np.flatnonzero(new)
        sizes = np.diff(np.concatenate([groups, [len(h)]]))
        several = sizes > 1
        if not several.any():
            break
        first = np.repeat(np.minimum.reduceat(open_, groups)[several], sizes[several])
        later = open_[np.repeat(several, sizes)]
        first, later = first[later != first], later[later != first]
        same = np.array([text[a:b] == text[c:d] for a, b, c, d in zip(
            left[later].tolist(), right[later].tolist(), left[first].tolist(), right[first].tolist())], bool)
        found[later[same]] = True
        open_ = later[~same]  # equal hashes of different words: compared among themselves
        open_ = open_[np.argsort(hashes[open_])]
    return found


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words that are separated by one byte of white space each."""
    gaps = np.flatnonzero((text == 0x20) | (text >= 0x09) & (text <= 0x0D))
    return np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(text)]])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


class Windows:
    """The windows of a chunk's documents, and which of them repeat an earlier one of the chunk."""

    def __init__(self, chunk: int, texts: list[bytes], length: int, seed: int):
        sizes = np.array([t.count(b" ") + 1 if t else 0 for t in texts])
        full = np.flatnonzero(sizes >= length)
        self.rows = (chunk << ROW_BITS) + full
        self.documents = full
        self.text = b"\n".join([texts[i] for i in full])
        self.at = np.empty(0, np.int64)
        self.repeated = self.at, self.at
        if not len(full):
            return
        sizes = sizes[full]
        data = np.frombuffer(self.text, np.uint8)
        self.left, self.right = word_bounds(data)
        self.begins = np.cumsum(sizes) - sizes
        self.of = np.repeat(np.arange(len(sizes)), sizes)
        hashes = run_hashes(data, self.left, self.right, length)
        inside = self.of[:len(hashes)] == self.of[length - 1:]
        starts = np.flatnonzero(inside)
        again = np.zeros(len(hashes), bool)
        again[starts] = repeats(self.text, hashes[starts], self.left[starts], self.right[starts + length - 1])
        self.repeated = _runs(again)
        self.at = np.flatnonzero(inside & ~again)
        self.least = smallest(run_hashes(data, self.left, self.right, seed), length - seed + 1)[self.at]

    @property
    def marks(self) -> np.ndarray:
        """The windows' minimisers, shortened to 40 bits."""
        return (self.least >> np.uint64(24)).astype(np.int64) if len(self.at) else self.at


def _marks(batches: Iterable[pa.RecordBatch], length: int, seed: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct minimisers, dealt to buckets by value."""
    for batch in batches:
        for chunk, texts in zip(batch.column("chunk").to_pylist(), batch.column("texts").to_pylist()):
            marks = np.unique(Windows(chunk, unpack_texts(texts), length, seed).marks)
            bucket = marks // -(-(1 << 40) // buckets)
            cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)), len(marks)]
            parts = [marks[a:b] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]], pa.int32()), pa.array([chunk] * len(parts), pa.int64()),
                 pa.array([pack_numbers(np.diff(p, prepend=0)) for p in parts], pa.binary())], names=["bucket", "of", "marks"])


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one bucket's minimisers, give each chunk those that another chunk has too."""
    chunks, packed = [], []
    for batch in batches:
        chunks += batch.column("of").to_pylist()
        packed += batch.column("marks").to_pylist()
    if not chunks:
        return
    marks = [np.cumsum(unpack_numbers(p)) for p in packed]
    together = np.sort(np.concatenate(marks))
    several = np.unique(together[1:][together[1:] == together[:-1]])
    for chunk, mine in zip(chunks, marks):
        found = mine[np.isin(mine, several, assume_unique=True)]
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([pack_numbers(np.diff(found, prepend=0))]),
                                              pa.array([len(found)], pa.int64())], names=["of", "marks", "n"])


PACKED = pa.schema([("bucket", pa.int32()), ("places", pa.binary()), ("words", pa.binary())])


def _send(chunks: pa.Table, shared: pa.Table, length: int, seed: int, buckets: int) -> pa.Table:
    """A chunk's own repeats, and its windows whose minimiser stands in another chunk.

    Consecutive windows of one document with one minimiser are packed as one string.
    """
    chunk = chunks.column("chunk")[0].as_py()
    w = Windows(chunk, unpack_texts(chunks.column("texts")[0].as_py()), length, seed)
    place = unpack_numbers(chunks.column("places")[0].as_py())[w.documents]
    out = []
    a, b = w.repeated
    if len(a):
        spans = np.stack([w.rows[w.of[a]], a - w.begins[w.of[a]], b - 1 + length - w.begins[w.of[a]]], axis=1)
        out.append((chunk % buckets, pack_numbers(spans.ravel()), None))
    marks = [np.cumsum(unpack_numbers(m)) for m in shared.column("marks").to_pylist()]
    sent = np.isin(w.marks, np.concatenate(marks)) if marks else np.zeros(len(w.at), bool)
    if sent.any():
        at, least = w.at[sent], w.least[sent]
        new = np.concatenate([[True], (np.diff(at) != 1) | (least[1:] != least[:-1]) | (w.of[at[1:]] != w.of[at[:-1]])])
        first = at[new]
        count = np.diff(np.concatenate([np.flatnonzero(new), [len(at)]]))
        bucket = (((least[new] * MIX) >> np.uint64(17)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first, count, bucket = first[order], count[order], bucket[order]
        places = np.stack([place[w.of[first]], w.rows[w.of[first]], first - w.begins[w.of[first]], count], axis=1)
        left, right = w.left[first].tolist(), w.right[first + count + length - 2].tolist()
        cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
        out += [(int(bucket[a]), pack_numbers(places[a:b].ravel()),
                 pack_bytes(b"\n".join([w.text[x:y] for x, y in zip(left[a:b], right[a:b])]))) for a, b in zip(cuts, cuts[1:])]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PACKED.types)], schema=PACKED) if out else PACKED.empty_table()


SPANS = "row long, start long, stop long"


def _spans(rows, start, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (rows, start, stop)], names=["row", "start", "stop"])


def _count(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One bucket: sort its windows and give the repeats as spans of words."""
    places, packed = [], []
    for batch in batches:
        for place, words in zip(batch.column("places").to_pylist(), batch.column("words").to_pylist()):
            numbers = unpack_numbers(place)
            if words is None:
                yield _spans(*numbers.reshape(-1, 3).T)
            else:
                places.append(numbers.reshape(-1, 4))
                packed.append(words)
    if not places:
        return
    ids, rows, start, count = np.concatenate(places).T
    joined = b"\n".join(map(unpack_bytes, packed))
    packed.clear()
    text = np.frombuffer(joined, np.uint8)
    left, right = word_bounds(text)
    sizes = count + length - 1
    begins = np.cumsum(sizes) - sizes
    which = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    # By document and position: the order of the packed strings, then of windows in each.
    rank = np.empty(len(count), np.int64)
    rank[np.lexsort((start, rows, ids))] = np.arange(len(count))
    order = np.argsort(rank[which], kind="stable")
    which, within = which[order], within[order]
    at = begins[which] + within
    again = repeats(joined, run_hashes(text, left, right, length)[at], left[at], right[at + length - 1])
    row, first = rows[which[again]], (start[which] + within)[again]
    if len(row):
        new = np.concatenate([[True], (np.diff(first) != 1) | (np.diff(row) != 0)])
        last = np.concatenate([np.flatnonzero(new)[1:], [len(row)]]) - 1
        yield _spans(row[new], first[new], first[last] + length)


def repeated_spans(chunks: DataFrame, *, length: int, seed: int) -> DataFrame:
    """``(row, start, stop)`` spans of words covered by windows that also start earlier.

    Buckets are handled in one task each; their numbers follow from the amount of text and
    of shared windows, so their sizes don't grow with the data.
    """
    spark = chunks.sparkSession
    cores = spark.sparkContext.defaultParallelism
    buckets = cores + (chunks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    marks = chunks.select("chunk", "texts").mapInArrow(
        partial(_marks, length=length, seed=seed, buckets=buckets), "bucket int, of long, marks binary")
    shared = stored(marks.repartitionById(buckets, F.col("bucket")).mapInArrow(_shared, "of long, marks binary, n long"), "shared-minimisers")
    buckets = cores + (shared.agg(F.sum("n")).first()[0] or 0) // BUCKET_RUNS

    def send(mine: pa.Table, others: pa.Table) -> pa.Table:
        return _send(mine, others, length, seed, buckets)

    packed = with_each_chunk(chunks.select("chunk", "places", "texts", "size"), shared, send, "bucket int, places binary, words binary")
    return packed.repartitionById(buckets, F.col("bucket")).mapInArrow(partial(_count, length=length), SPANS)


def _cut(chunks: pa.Table, spans: pa.Table) -> pa.Table:
    """A chunk's documents without the words in ``spans``."""
    lines = unpack_texts(chunks.column("texts")[0].as_py())
    row, start, stop = (spans.column(c).to_numpy() for c in ("row", "start", "stop"))
    order = np.argsort(row, kind="stable")
    row, start, stop = row[order] & ((1 << ROW_BITS) - 1), start[order], stop[order]
    ends = np.searchsorted(row, np.arange(len(lines)), "right")
    out, a = [], 0
    for line, b in zip(lines, ends.tolist()):
        n = removed = line.count(b" ") + 1 if line else 0
        if a < b:
            drop = np.zeros(n + 1, np.int64)
            np.add.at(drop, start[a:b], 1)
            np.add.at(drop, stop[a:b], -1)
            words = line.split(b" ")
            kept = [words[i] for i in np.flatnonzero(np.cumsum(drop[:n]) == 0).tolist()]
            line, removed = b" ".join(kept), n - len(kept)
        else:
            removed = 0
        out.append((n, removed, hashlib.sha256(line).hexdigest(), line.decode()))
        a = b
    n, removed, digest, kept = zip(*out)
    return pa.table([chunks.column("ids").combine_chunks().flatten(), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(digest), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, *, length: int = 50, seed: int = 8, key: str = "doc_id", text: str = "text",
                   keep_text: bool = True) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Earlier means a smaller key, or an earlier start in the same document; documents
    with one key follow the table's order, and null keys come last.  One row per
    document: ``key``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` (the
    kept words with one space between).  Null texts have no words.
    """
    chunks = text_chunks(docs, key, text, lambda t: b" ".join((t or b"").split()))
    id_type = docs.schema[key].dataType.simpleString()
    spans = repeated_spans(chunks, length=length, seed=min(seed, length)).withColumn("of", F.shiftright("row", ROW_BITS))
    found = with_each_chunk(
        chunks.select("chunk", "ids", "texts", "size"), spans, _cut, f"id {id_type}, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return found.select(F.col("id").alias(key), "n_words", "n_removed", "kept_sha256", *["kept_text"] * keep_text)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), length=20, keep_text=False)
