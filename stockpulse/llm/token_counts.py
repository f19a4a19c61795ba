"""Token counts of documents, from the pieces of each distinct word.

No SentencePiece piece spans the start of a word, so a text's token count is the sum of
its words' counts.  Texts are handled in slices of some MB.  A slice keeps its distinct
words once and, per document, which of them it holds and how often.  The distinct words go
to buckets, where each one of the whole table is encoded once; their numbers of pieces
return to the slices, and every document sums up.  Neither texts nor token ids travel.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from stockpulse.llm.frames import pack_numbers, read_table, slices, stored, unpack_numbers
from stockpulse.llm.pieces import MARK, default_model, read_model
from stockpulse.session import ship_package

# A word with the spaces before it, spaces before a line break, or the break.
WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
# Text in a slice, and distinct words after which it ends early.
SLICE_BYTES = 48 << 20
SLICE_WORDS = 1_000_000
# Words of slices in a bucket.
BUCKET_WORDS = 1_000_000


class Slice:
    """Documents and the words that they hold."""

    def __init__(self, number: int):
        self.number = number
        self.places: dict[str, int] = {}
        self.held, self.times, self.sizes = array("i"), array("i"), array("i")
        self.documents: list[pa.Array] = []
        self.bytes = 0

    def add(self, kept: pa.Array, texts: pa.Array) -> None:
        sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
        self.bytes += pc.sum(sizes).as_py() or 0
        self.documents.append(pa.StructArray.from_arrays([kept, sizes], ["kept", "n_bytes"]))
        places = self.places
        for text in texts.to_pylist():
            # A space is put before every text that isn't empty.
            found = Counter(WORDS.findall(MARK + text.replace(" ", MARK))) if text else {}
            self.held.extend([places.setdefault(w, len(places)) for w in found])
            self.times.extend(found.values())
            self.sizes.append(len(found))

    def row(self) -> pa.RecordBatch:
        """The slice as one row; its words are in the order of their checksums."""
        words = list(self.places)
        order = np.argsort([crc32(w.encode()) for w in words], kind="stable")
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        of = np.repeat(np.arange(len(self.sizes)), np.frombuffer(self.sizes, np.int32))
        at = of * len(words) + place[np.frombuffer(self.held, np.int32)] if words else np.empty(0, np.int64)
        sorting = np.argsort(at)
        documents = pa.concat_arrays(self.documents)
        return pa.RecordBatch.from_arrays([
            pa.array([self.number], pa.int64()),
            pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
            pa.array([pack_numbers(np.diff(at[sorting], prepend=0))]),
            pa.array([pack_numbers(np.frombuffer(self.times, np.int32)[sorting])]),
            pa.array([pa.compress(" ".join([words[i] for i in order]).encode(), "zstd", asbytes=True)]),
            pa.array([sum(len(w.encode()) + 1 for w in words) - 1 if words else 0], pa.int64()),
            pa.array([len(words)], pa.int64()),
        ], names=["slice", "documents", "held", "times", "words", "size", "n_words"])


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = Slice(TaskContext.get().partitionId() << 33)
    for batch in batches:
        for part in slices(batch, "text"):
            now.add(part.column("kept"), part.column("text"))
            if now.bytes >= SLICE_BYTES or len(now.places) >= SLICE_WORDS:
                yield now.row()
                now = Slice(now.number + 1)
    if now.documents:
        yield now.row()


def _deal(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Cut each slice's words into buckets by checksum."""
    for batch in batches:
        for number, packed, size in zip(*(batch.column(c).to_pylist() for c in ("slice", "words", "size"))):
            words = pa.decompress(packed, size, "zstd", asbytes=True).split(b" ")
            bucket = np.array([crc32(w) * buckets >> 32 for w in words])
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            parts = [b" ".join(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)])]
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[starts], pa.int32()), pa.array([number] * len(parts), pa.int64()),
                pa.array([pa.compress(p, "zstd", asbytes=True) for p in parts], pa.binary()),
                pa.array([len(p) for p in parts], pa.int64()),
            ], names=["bucket", "of", "words", "size"])


def _pieces(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """The number of pieces of a bucket's words; each distinct one is encoded once.

    The library puts a space before what it encodes.  A line break in between keeps that
    space apart from the word; both are tokens of their own and aren't counted.
    """
    processor = SentencePieceProcessor(model_proto=model.value)
    around = len(processor.encode("\n"))
    known: dict[str, int] = {}
    bucket = None
    for batch in batches:
        found = []
        for at, packed, size in zip(*(batch.column(c).to_pylist() for c in ("bucket", "words", "size"))):
            if at != bucket:
                bucket = at
                known.clear()
            words = pa.decompress(packed, size, "zstd", asbytes=True).decode().split(" ")
            new = [w for w in words if w not in known]
            for i in range(0, len(new), 10_000):
                some = new[i:i + 10_000]
                known.update(zip(some, [len(ids) - around for ids in processor.encode(["\n" + w for w in some], num_threads=1)]))
            found.append(pack_numbers(np.array([known[w] for w in words])))
        yield pa.RecordBatch.from_arrays([batch.column("of"), batch.column("bucket"), pa.array(found, pa.binary())],
                                         names=["of", "bucket", "pieces"])


def _sums(slice_: pa.Table, buckets: pa.Table) -> pa.Table:
    """Token counts of one slice's documents."""
    documents = slice_.column("documents").combine_chunks().flatten()
    tokens = np.zeros(len(documents), np.int64)
    if buckets.num_rows:
        pieces = np.concatenate([unpack_numbers(p) for p in buckets.sort_by("bucket").column("pieces").to_pylist()])
        at = np.cumsum(unpack_numbers(slice_.column("held")[0].as_py()))
        times = unpack_numbers(slice_.column("times")[0].as_py())
        np.add.at(tokens, at // len(pieces), pieces[at % len(pieces)] * times)
    return pa.table([*documents.flatten(), pa.array(tokens)], names=["kept", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, model: bytes, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Tokens are those the SentencePiece library gives, without begin or end tokens.  Null
    and empty texts have none.  Rows may repeat.  A kept column named ``n_bytes`` or
    ``n_tokens`` gives way to the new one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = T.StructType([T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(keep)])
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).cast(kept).alias("kept"), F.col(text).alias("text"))
    document = T.StructType([T.StructField("kept", kept), T.StructField("n_bytes", T.LongType())])
    split = rows.mapInArrow(_split, T.StructType([
        T.StructField("slice", T.LongType()), T.StructField("documents", T.ArrayType(document)),
        *[T.StructField(c, T.BinaryType()) for c in ("held", "times", "words")],
        *[T.StructField(c, T.LongType()) for c in ("size", "n_words")]]))
    split = stored(split, "word-frequencies")
    buckets = max(spark.sparkContext.defaultParallelism, (split.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS + 1)
    dealt = split.filter("n_words > 0").select("slice", "words", "size").mapInArrow(
        partial(_deal, buckets=buckets), "bucket int, of long, words binary, size long")
    pieces = dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(
        partial(_pieces, model=spark.sparkContext.broadcast(model)), "of long, bucket int, pieces binary")
    sums = split.select("slice", "documents", "held", "times").groupBy("slice").cogroup(pieces.groupBy("of")).applyInArrow(
        _sums, T.StructType([*document.fields, T.StructField("n_tokens", T.LongType())]))
    old = [F.col(f"kept.c{i}").alias(c) for i, c in enumerate(keep) if c.lower() not in ("n_bytes", "n_tokens")]
    return sums.select(*old, "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, tables_dir: str, context: int = 4096) -> DataFrame:
    """Every document's token count, and whether it exceeds a model's context."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), read_model(default_model()))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
