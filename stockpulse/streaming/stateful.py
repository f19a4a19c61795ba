"""Keyed state of the streaming ledger, kept in Spark's own state store.

Three steps follow one another, each a ``transformWithState`` over a stream of
records:

* :class:`PartitionClock`, per log partition: drops records read twice and gives
  records without a time the partition's time;
* :class:`StockKeeper`, per shelf of items: judges each record against its item's stock;
* :class:`OpenWindows`, per log partition: counts rejections in windows and gives a
  window out once, when the partition's stream time closes it.

State lives in RocksDB beside the query's checkpoint, so a micro-batch writes only the
entries it touched.  Each reading or writing of an entry is a call from Python to the
JVM, far dearer than judging a record, so entries hold packs too: their number, and with
it that of the calls, is bounded however many items there are.  Records reach a step in
packs (see :mod:`stockpulse.streaming.packs`), in any order within a micro-batch; each
step sorts its own by ``seq``.  A step holds one
key's records of one micro-batch in memory, so the source's limit per micro-batch
(``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) bounds the memory of a task, however
long the history is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stockpulse.operators import ledger
from stockpulse.operators.ledger import settle
from stockpulse.operators.windows import WindowSpec
from stockpulse.schemas import PRICE
from stockpulse.sources.sinks import hadoop_path
from stockpulse.streaming import packs
from stockpulse.streaming.packs import PACK_ROWS, pack, packed, runs, together, unpack, unpacked

STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Local folders, HDFS and object stores have checksums of their own.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# By default, Hadoop runs several shell commands for each file that a task commits to a local or
# mounted folder, which takes longer than the work on a small part of the state.
LOCAL_FILES = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


PARTITIONS = "spark.sql.shuffle.partitions"

# State is divided into at least so many parts, since a query may start before all its executors do.
LEAST_PARTS = 16


def state_parts(spark: SparkSession) -> int:
    """Into how many parts a new query divides its state: two a core, if the session allows so many.

    In every micro-batch, each step runs a task for each part, and a task takes most of a
    second to reach its state, however few records it has.  A query started again keeps
    the number in its checkpoint.
    """
    return min(int(spark.conf.get(PARTITIONS)), max(LEAST_PARTS, 2 * spark.sparkContext.defaultParallelism))


@contextmanager
def state_store(spark: SparkSession, checkpoint_dir: str):
    """Settings of the state store for a query started inside; the session keeps its own."""
    settings = STORE | {PARTITIONS: str(state_parts(spark))}
    _, files = hadoop_path(spark, checkpoint_dir)
    if files.getScheme() == "file":
        settings |= LOCAL_FILES
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@contextmanager
def code_sent_along():
    """Python steps added to a stream inside carry their code.

    Spark also loads stateful steps in a process on the driver that doesn't see this package.
    """
    modules = [sys.modules[__name__], ledger, packs]
    for m in modules:
        cloudpickle.register_pickle_by_value(m)
    try:
        yield
    finally:
        for m in modules:
            cloudpickle.unregister_pickle_by_value(m)


def with_state(df: DataFrame, keys: list[str], step: StatefulProcessor, schema: T.StructType) -> DataFrame:
    """The rows that ``step`` gives for those of ``df``, handled key by key."""
    return df.groupBy(*keys).transformWithState(step, schema, outputMode="Append", timeMode="None")


PACKS = T.StructType([T.StructField("records", T.BinaryType())])


def unseen(offsets: pa.Array, applied: int | None) -> np.ndarray:
    """Where the records above offset ``applied`` stand, in order, each offset once."""
    offsets = offsets.to_numpy()
    order = np.argsort(offsets, kind="stable")
    offsets = offsets[order]
    new = np.append(True, offsets[1:] != offsets[:-1])
    return order[new if applied is None else new & (offsets > applied)]


# A log partition's records are told apart in so many shares, since a step holds all that it gives for a key.
SHARES = 16


class NewRecords(StatefulProcessor):
    """Each record of a log partition, or of a share of it, once, by its offset, which ascends as records arrive."""

    def __init__(self, record: T.StructType):
        self.record = to_arrow_schema(record)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.applied = handle.getValueState("applied", "offset long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        (applied,) = self.applied.get() or (None,)
        records = unpack((r.records for r in rows), self.record)
        new = unseen(records.column("offset"), applied)
        if len(new):
            self.applied.update((records.column("offset")[new[-1]].as_py(),))
        for _, p in runs(records, new, ["partition"]):
            yield Row(records=p)

    def close(self) -> None:
        pass


def new_records(stream: DataFrame, partition: list[str]) -> DataFrame:
    """The records of a stream of raw topics, without those read before."""
    shared = stream.withColumn("_share", F.pmod(F.xxhash64("offset"), F.lit(SHARES)))
    keys = [*partition, "_share"]
    with code_sent_along():
        new = with_state(packed(shared, keys), keys, NewRecords(shared.schema), PACKS)
        return unpacked(new, {"records": shared.schema}, stream.schema)


# ---------------------------------------------------------------------------
# Records and their time
# ---------------------------------------------------------------------------

# What the ledger does not look at; it travels as one column.
DETAILS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("txn_count", T.IntegerType()),
])

# Times are microseconds since the epoch.
RECORD = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.LongType()),
    T.StructField("request", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("txn_us", T.LongType()),
    T.StructField("details", DETAILS),
])

TIMED = T.StructType([*RECORD.fields, T.StructField("extracted_us", T.LongType()), T.StructField("shelf", T.IntegerType())])

CLOCK_STATE = "max_seq long, time_us long"

# Stands for a missing time, below all others.
NO_TIME = -(1 << 63)

SHELF_PACKS = T.StructType([TIMED["shelf"], *PACKS.fields])

# Items share 2 ** SHELF_BITS shelves: a step takes long to start on a key, whatever it holds.
SHELF_BITS = 10


# A shelf keeps its items in 2 ** DRAWER_BITS drawers, each one entry of the state.
DRAWER_BITS = 3


def shelves(items: np.ndarray) -> np.ndarray:
    """The shelf of each item, by the upper bits of a multiplicative hash."""
    return drawers(items) >> DRAWER_BITS


def drawers(items: np.ndarray) -> np.ndarray:
    """The drawer of each item, numbered through all shelves."""
    bits = np.uint64(64 - SHELF_BITS - DRAWER_BITS)
    return (items.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> bits).astype(np.int32)


def records(txn: DataFrame) -> DataFrame:
    """Typed transactions in the form that the steps read."""
    return txn.select(
        "partition", "seq", "key", "request", "quantity", "state", F.unix_micros("txn_time").alias("txn_us"),
        F.struct(*DETAILS.fieldNames()).alias("details"),
    )


class PartitionClock(StatefulProcessor):
    """Keyed and timely records of one log partition that are new, by shelf, with their time.

    Offsets ascend as records arrive, so a record at or below the highest one applied
    was read before.  ``extracted_us`` is the record's time or, without one, the highest
    time among the partition's earlier records, those without a key included.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", CLOCK_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        applied, now = self.clock.get() or (None, None)
        records = unpack((r.records for r in rows), to_arrow_schema(RECORD))
        new = unseen(records.column("seq"), applied)
        if not len(new):
            return
        times = pc.fill_null(records.column("txn_us"), NO_TIME).to_numpy()[new]
        highest = np.maximum.accumulate(np.append(NO_TIME if now is None else now, times))
        now = int(highest[-1])
        self.clock.update((records.column("seq")[new[-1]].as_py(), None if now == NO_TIME else now))

        extracted = np.empty(records.num_rows, np.int64)
        extracted[new] = np.where(times == NO_TIME, highest[:-1], times)
        new = new[(extracted[new] >= 0) & records.column("key").is_valid().to_numpy(False)[new]]
        shelf = shelves(pc.fill_null(records.column("key"), 0).to_numpy())
        timed = pa.RecordBatch.from_arrays([*records.columns, pa.array(extracted), pa.array(shelf)], schema=to_arrow_schema(TIMED))
        for (place,), p in runs(timed, new[np.argsort(shelf[new], kind="stable")], ["shelf"]):
            yield Row(shelf=place, records=p)

    def close(self) -> None:
        pass


# ---------------------------------------------------------------------------
# The ledger
# ---------------------------------------------------------------------------

JUDGED = T.StructType([
    *RECORD.fields,
    TIMED["extracted_us"],
    T.StructField("stock_after", T.LongType()),
    T.StructField("event_us", T.LongType()),
    T.StructField("quarantined", T.BooleanType()),
])

# An item's stock and event time, and the last record judged.
ITEM_STATE = T.StructType([
    T.StructField("item", T.LongType()),
    T.StructField("stock", T.LongType()),
    T.StructField("event_us", T.LongType()),
    T.StructField("last", RECORD),
])


# What the windows look at in a rejected record.
REJECTION = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.LongType()),
    T.StructField("event_us", T.LongType()),
])

# Judged records, in lanes below zero, and rejections, in the lane of their partition.
LANE_PACKS = T.StructType([
    T.StructField("lane", T.IntegerType()),
    *PACKS.fields,
    T.StructField("rejections", T.BinaryType()),
])

# Lanes over which judged records spread on their way past the windows.
LANES = 64


def plain(column: pa.Array) -> list:
    """The column's values; quicker than Arrow's own way unless numbers are missing."""
    missing = column.null_count and pa.types.is_integer(column.type)
    return column.to_pylist() if missing else column.to_numpy(zero_copy_only=False).tolist()


class StockKeeper(StatefulProcessor):
    """Judges each item's records in order against the stock that its state holds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.drawers = handle.getMapState("drawers", "drawer int", "items binary")

    def stored(self, items: np.ndarray) -> pa.RecordBatch:
        """What the state holds in the drawers of ``items``."""
        found = [self.drawers.getValue((d,)) for d in np.unique(drawers(items)).tolist()]
        schema = to_arrow_schema(ITEM_STATE)
        return unpack([bytes(f[0]) for f in found if f], schema) if any(found) else pa.RecordBatch.from_pylist([], schema)

    def store(self, stored: pa.RecordBatch, changed: pa.RecordBatch) -> None:
        """Put ``changed`` items in their drawers, beside the others that these hold."""
        touched = np.isin(drawers(stored.column("item").to_numpy()), drawers(changed.column("item").to_numpy()))
        others = pc.and_(pa.array(touched), pc.invert(pc.is_in(stored.column("item"), changed.column("item"))))
        items = pa.concat_batches([changed, stored.filter(others)])
        for drawer, p in together(items, drawers(items.column("item").to_numpy())):
            self.drawers.updateValue((drawer,), (p,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        records = unpack((r.records for r in rows), to_arrow_schema(TIMED))
        records = records.take(pa.array(np.lexsort([records.column(c).to_numpy() for c in ("seq", "key")])))
        stored = self.stored(records.column("key").to_numpy())
        before = {item: state for item, *state in zip(*[plain(stored.column(c)) for c in ("item", "stock", "event_us")])}
        states, stocks, times, quarantined = [], [], [], []
        fields = zip(*[plain(records.column(c)) for c in ("request", "quantity", "state", "extracted_us", "key")])
        changed = []
        for item, its_records in groupby(fields, key=itemgetter(4)):
            stock, latest = before.get(item, (0, None))
            last = None
            for request, quantity, state, time, _ in its_records:
                state, stock, held = settle(stock, request, quantity, state)
                if not held:
                    latest = time if latest is None or time > latest else latest
                    last = len(states)
                states.append(state)
                stocks.append(stock)
                times.append(latest)
                quarantined.append(held)
            if last is not None:
                changed.append((item, stock, latest, last))
        found = {"state": states, "stock_after": stocks, "event_us": times, "quarantined": quarantined}
        schema = to_arrow_schema(JUDGED)
        judged = pa.RecordBatch.from_arrays(
            [pa.array(found[f.name], f.type) if f.name in found else records.column(f.name) for f in schema], schema=schema)
        if changed:
            *columns, last = [pa.array(c, pa.int64()) for c in zip(*changed)]
            newest = judged.select(RECORD.fieldNames()).take(last).to_struct_array()
            self.store(stored, pa.RecordBatch.from_arrays([*columns, newest], schema=to_arrow_schema(ITEM_STATE)))

        for first in range(0, judged.num_rows, PACK_ROWS):
            lane = -1 - (key[0] + first // PACK_ROWS) % LANES
            yield Row(lane=lane, records=pack(judged.slice(first, PACK_ROWS)), rejections=None)
        rejected = np.array([s == "REJECTED" and not held for s, held in zip(states, quarantined)])
        for (partition,), p in runs(judged.select(REJECTION.fieldNames()), np.flatnonzero(rejected), ["partition"]):
            yield Row(lane=partition, records=None, rejections=p)

    def close(self) -> None:
        pass


# ---------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------


ASIDE_AND_PACKS = T.StructType([T.StructField("aside", T.BinaryType()), *PACKS.fields])


class LogWriter(StatefulProcessor):
    """Gives requests their offsets in one log partition, by submission time.

    An element of a bulk body is stamped later than the body's arrival, so it waits until
    a body has arrived at or after its stamp: from then on every new request sorts after
    it.  Lanes with a negative number hold refused requests, which pass through.
    """

    def __init__(self, arrived: T.StructType, request: T.StructType):
        self.arrived, self.request = arrived, request

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.end = handle.getValueState("end", "next_seq long, arrived_us long")
        self.waiting = handle.getListState("waiting", self.request)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] < 0:
            for row in rows:
                yield Row(aside=row.records, records=None)
            return
        seq, arrived = self.end.get() or (0, -1)
        names = self.request.fieldNames()
        held = [dict(zip(names, r)) for r in self.waiting.get()]
        new = unpack((r.records for r in rows), to_arrow_schema(self.arrived))
        arrived = max(arrived, pc.max(new.column("arrived_us")).as_py())
        # One copy of the requests at a time: a micro-batch's requests of a partition are held together.
        ticks = new.column("tick")
        requests = new.select(names).cast(to_arrow_schema(self.request))
        del new
        if pc.any(ticks).as_py():
            requests = requests.filter(pc.invert(ticks))
        if held:
            requests = pa.concat_batches([pa.RecordBatch.from_pylist(held, to_arrow_schema(self.request)), requests])
        order = pc.sort_indices(requests, [(c, "ascending") for c in ("txn_us", "body_id", "position")]).to_numpy()
        ready = pc.sum(pc.less_equal(requests.column("txn_us"), arrived)).as_py() or 0
        for first in range(0, ready, PACK_ROWS):
            part = requests.take(pa.array(order[first:min(ready, first + PACK_ROWS)]))
            n = part.num_rows
            part = part.append_column("partition", pa.array(np.full(n, key[0], np.int32)))
            yield Row(aside=None, records=pack(part.append_column("seq", pa.array(np.arange(seq, seq + n)))))
            seq += n
        self.end.update((seq, arrived))
        if ready < len(order):
            late = requests.take(pa.array(order[ready:])).to_pylist()
            self.waiting.put([tuple(r[f] for f in names) for r in late])
        elif held:
            self.waiting.clear()

    def close(self) -> None:
        pass


def numbered_requests(rows: DataFrame, request: T.StructType, published: T.StructType) -> DataFrame:
    """Requests of a stream with their place in the log partition that ``lane`` names."""
    with code_sent_along():
        numbered = with_state(packed(rows, ["lane"]), ["lane"], LogWriter(rows.schema, request), ASIDE_AND_PACKS)
        return unpacked(numbered, {"aside": rows.schema, "records": published}, published)


# ---------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------

CLOSED = T.StructType([
    T.StructField("window_kind", T.StringType()),
    T.StructField("window_us", T.LongType()),
    T.StructField("window_end_us", T.LongType()),
    T.StructField("rejected_count", T.LongType()),
])

JUDGED_AND_CLOSED = T.StructType([*JUDGED.fields, *CLOSED.fields])

CLOSED_WINDOW = T.StructType([T.StructField("key", T.LongType()), *CLOSED.fields])

# Rejections of each item in an open window.
COUNTS = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType())])

PACKS_AND_CLOSED = T.StructType([*PACKS.fields, T.StructField("closed", T.BinaryType())])


class OpenWindows(StatefulProcessor):
    """Rejections of one log partition, counted in windows until these close.

    The partition's stream time is the highest event time among its rejections so far.
    A rejection counts in the windows still open when it arrives.  Closed windows leave
    the state, so it holds no more than the rejections of one window length and grace.
    Lanes with a negative number hold judged records, which pass through.
    """

    def __init__(self, specs: list[WindowSpec]):
        self.specs = [(s.kind, *(int(x) * 1_000_000 for x in (s.size_s, s.hop_s, s.phase_s, s.grace_s))) for s in specs]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("stream_time", "time_us long")
        self.open = handle.getMapState("open", "window_kind string, window_us long, size_us long", "counts binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] < 0:
            for row in rows:
                yield Row(records=row.records, closed=None)
            return
        rejections = unpack((r.rejections for r in rows), to_arrow_schema(REJECTION))
        order = np.argsort(rejections.column("seq").to_numpy(), kind="stable")
        times = rejections.column("event_us").to_numpy()[order]
        items = rejections.column("key").to_numpy()[order]
        (before,) = self.clock.get() or (-1,)
        clock = np.maximum.accumulate(np.maximum(times, before))
        now = int(clock[-1])
        self.clock.update((now,))
        carried = {tuple(k): bytes(counts) for k, (counts,) in self.open.iterator()}
        for kind, size, hop, phase, grace in self.specs:
            old = {w: counts for (k, w, s), counts in carried.items() if (k, s) == (kind, size)}
            held = [unpack([counts], to_arrow_schema(COUNTS)) for counts in old.values()]
            starts = [np.full(h.num_rows, w) for w, h in zip(old, held)]
            keys, counts = ([h.column(c).to_numpy() for h in held] for c in ("key", "n"))
            newest = times - (times - phase) % hop
            for back in range(0, size, hop):
                start = newest - back
                counted = (start > times - size) & (start >= 0) & (start + size + grace > clock)
                starts.append(start[counted])
                keys.append(items[counted])
                counts.append(np.ones(len(starts[-1]), np.int64))
            columns = {"start": starts, "key": keys, "n": counts}
            windows = pa.table({c: np.concatenate(parts) for c, parts in columns.items()})
            windows = windows.group_by(["start", "key"]).aggregate([("n", "sum")])
            closes = pc.less_equal(pc.add(windows["start"], size + grace), now)
            left = windows.filter(pc.invert(closes)).sort_by("key")
            columns = [left[c].combine_chunks() for c in ("key", "n_sum")]
            for w, p in together(pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(COUNTS)), left["start"].to_numpy()):
                if old.get(w) != p:
                    self.open.updateValue((kind, w, size), (p,))
            for w in old:
                if w + size + grace <= now:
                    self.open.removeKey((kind, w, size))
            closed = windows.filter(closes)
            for first in range(0, closed.num_rows, PACK_ROWS):
                part = closed.slice(first, PACK_ROWS)
                fields = [part["key"], pa.repeat(kind, part.num_rows), part["start"], pc.add(part["start"], size), part["n_sum"]]
                table = pa.table(fields, schema=to_arrow_schema(CLOSED_WINDOW)).combine_chunks()
                yield Row(records=None, closed=pack(table.to_batches()[0]))

    def close(self) -> None:
        pass


def judged_stream(txn: DataFrame, specs: list[WindowSpec]) -> DataFrame:
    """Every keyed and timely record of a stream of transactions, judged or quarantined.

    With ``specs``, there is also a row for each of these windows that closes, told by
    ``window_kind``.
    """
    with code_sent_along():
        timed = with_state(packed(records(txn), ["partition"]), ["partition"], PartitionClock(), SHELF_PACKS)
        judged = with_state(timed, ["shelf"], StockKeeper(), LANE_PACKS)
        if not specs:
            return unpacked(judged, {"records": JUDGED}, JUDGED)
        counted = with_state(judged, ["lane"], OpenWindows(specs), PACKS_AND_CLOSED)
        return unpacked(counted, {"records": JUDGED, "closed": CLOSED_WINDOW}, JUDGED_AND_CLOSED)
