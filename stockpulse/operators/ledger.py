"""The stock ledger: an order-dependent fold per item.

Rules of one step, with stock ``b`` before the row and quantity ``q``:

* SHIPPING: ``b < q`` rejects the row and leaves the stock; otherwise the row is
  approved and the stock drops by ``q``.  A SHIPPING without a quantity cannot be
  judged: it is quarantined and changes nothing.
* ADD: the stock grows by ``q`` (a missing quantity adds nothing); approved.
* Any other request text, or none: stock unchanged, incoming state kept.
* A row that would take the stock out of the 64-bit range is quarantined too.

Signs are not checked, so a negative ADD can take the stock below zero.  The
rejection of an oversized shipment is not a clamp: ``+5 -9 -3`` ends at 2, not 0,
so no running sum expresses the ledger.

Plan shape: one hash exchange on ``key`` and a sort by ``(key, seq)`` inside each
partition, then the fold streams through Arrow batches with O(1) state per key
(``mapInArrow``), so memory never depends on the length of a key's history.
Only the fold's own columns take this way (:func:`fold_columns`).  Names and other
payload can be long, and one item can hold a large share of all rows, so full rows
never meet by item: they move once, spread evenly by ``(partition, seq)``, where
:func:`with_payload` joins the verdicts to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stockpulse.operators.clock import running_max
from stockpulse.session import ship_package
from stockpulse.schemas import LEDGER_COLUMNS, TRANSACTION_COLUMNS, TXN_FIELDS



def epoch():
    """The Unix epoch as a timestamp literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp")

_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


# ---------------------------------------------------------------------------
# Event-time extraction (partition time fallback) and record filtering
# ---------------------------------------------------------------------------


# Order among records sharing (partition, seq): the first one is kept.  Only
# the fields that decide verdicts and times take part, so the choice never
# forces a read of payload columns (names can be long) a plan does not need.
REPEAT_ORDER = ("key", "txn_time", "request", "quantity", "state")


def with_extracted_time(txn: DataFrame, partition_time_seed: DataFrame | None = None) -> DataFrame:
    """Drop repeated records and add ``extracted_time``.

    Records repeated with the same ``(partition, seq)`` are copies and count
    once (the first in ``REPEAT_ORDER`` is kept).  ``extracted_time`` is the payload ``txn_time``, or, when that is null,
    the partition time: the highest ``txn_time`` among lower-seq records of the
    same partition over all keys (null keys included).  ``partition_time_seed``
    is an optional ``(partition, partition_time)`` frame carried over from
    records processed earlier.
    """
    d = running_max(
        txn,
        "txn_time",
        "_partition_time",
        inclusive=False,
        seed=partition_time_seed,
        mark_repeats="_repeat",
        tiebreak=REPEAT_ORDER,
    )
    return (
        d.filter(~F.col("_repeat"))
        .withColumn("extracted_time", F.coalesce("txn_time", "_partition_time"))
        .drop("_repeat", "_partition_time")
    )


def is_timely(extracted_time: str = "extracted_time"):
    """Rows the time extractor keeps: a time exists and is not before 1970."""
    return F.col(extracted_time).isNotNull() & (F.col(extracted_time) >= epoch())


def is_unjudgeable(request: str = "request", quantity: str = "quantity"):
    """A SHIPPING without quantity: the stock comparison is undefined."""
    return (F.col(request) == "SHIPPING") & F.col(quantity).isNull()


def ledger_rows(extracted: DataFrame, require_time: bool = True) -> DataFrame:
    """Rows that reach the ledger: keyed and timely (if required).

    SHIPPING rows without quantity reach the fold too; it passes them through
    flagged ``quarantined`` without touching the stock, so the judged rows and
    the quarantine come out of one pass.
    """
    cond = F.col("key").isNotNull()
    if require_time:
        cond = cond & is_timely()
    return extracted.filter(cond)


def judgeable_rows(extracted: DataFrame, require_time: bool = True) -> DataFrame:
    """Ledger rows without the SHIPPING rows that lack a quantity."""
    return ledger_rows(extracted, require_time).filter(~F.coalesce(is_unjudgeable(), F.lit(False)))


# ---------------------------------------------------------------------------
# The fold
# ---------------------------------------------------------------------------

def settle(stock: int, request: str | None, quantity: int | None, state: str | None) -> tuple[str | None, int, bool]:
    """One step of the ledger: the record's state, the stock after it, whether it is quarantined."""
    if request == "ADD":
        left, verdict = stock + (quantity or 0), "APPROVED"
    elif request != "SHIPPING":
        return state, stock, False
    elif quantity is None:
        return state, stock, True
    elif stock < quantity:
        return "REJECTED", stock, False
    else:
        left, verdict = stock - quantity, "APPROVED"
    return (verdict, left, False) if _LONG_MIN <= left <= _LONG_MAX else (state, stock, True)


def _ts_to_ints(arr: pa.Array) -> list:
    return pc.cast(arr, pa.int64()).to_pylist()


def _stock_fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted ``(key, _seed, seq)`` batches; state survives batch bounds.

    A seed row (``_seed == 0``) sets the starting stock (``quantity``) and event
    time (``extracted_time``) of its key and emits nothing.
    """
    cur_key = object()
    stock = 0
    tmax = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        names = batch.schema.names
        col = {name: batch.column(i) for i, name in enumerate(names)}
        keys = col["key"].to_pylist()
        if "_segment" in col:
            keys = list(zip(keys, col["_segment"].to_pylist()))
        seeds = col["_seed"].to_pylist()
        qty = col["quantity"].to_pylist()
        req = col["request"].to_pylist()
        state_in = col["state"].to_pylist()
        times = _ts_to_ints(col["extracted_time"])
        ts_type = col["extracted_time"].type

        keep = [True] * n
        state_out = [None] * n
        after = [None] * n
        event = [None] * n
        held = [False] * n
        for i in range(n):
            k = keys[i]
            if k != cur_key:
                cur_key = k
                stock = 0
                tmax = None
            if seeds[i] == 0:
                stock = qty[i] or 0
                tmax = times[i]
                keep[i] = False
                continue
            state_out[i], stock, held[i] = settle(stock, req[i], qty[i], state_in[i])
            after[i] = stock
            t = times[i]
            if not held[i] and t is not None and (tmax is None or t > tmax):
                tmax = t
            event[i] = tmax

        mask = pa.array(keep)
        arrays = []
        out_names = []
        for name in names:
            if name in ("_seed", "extracted_time", "state", "_segment"):
                continue
            arrays.append(col[name])
            out_names.append(name)
        arrays += [
            pa.array(state_out, pa.string()),
            col["extracted_time"],
            pa.array(after, pa.int64()),
            pa.array(event, pa.int64()).cast(ts_type),
        ]
        arrays.append(pa.array(held, pa.bool_()))
        out_names += ["state", "extracted_time", "stock_after", "event_time", "quarantined"]
        out = pa.RecordBatch.from_arrays(arrays, names=out_names).filter(mask)
        if out.num_rows:
            yield out


def _fold_schema(df: DataFrame) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in ("_seed", "extracted_time", "state", "_segment")]
    return T.StructType(
        fields
        + [
            T.StructField("state", T.StringType()),
            T.StructField("extracted_time", T.TimestampType()),
            T.StructField("stock_after", T.LongType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("quarantined", T.BooleanType()),
        ]
    )


def seed_rows(seeds: DataFrame, like: DataFrame) -> DataFrame:
    """Turn ``(key, stock, event_time)`` seeds into fold input rows."""
    cols = []
    for f in like.schema.fields:
        if f.name == "key":
            cols.append(F.col("key").cast("long"))
        elif f.name == "quantity":
            cols.append(F.col("stock").cast("long").alias("quantity"))
        elif f.name == "extracted_time":
            cols.append(F.col("event_time").cast("timestamp").alias("extracted_time"))
        elif f.name == "_seed":
            cols.append(F.lit(0).alias("_seed"))
        elif f.name == "_segment":
            cols.append(F.col("segment").cast("long").alias("_segment"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return seeds.select(*cols)


# Columns the fold itself reads; everything else is payload carried along.
FOLD_CORE = ("key", "partition", "seq", "quantity", "request", "state")


def judge(rows: DataFrame, seeds: DataFrame | None = None,
          carry: tuple[str, ...] | None = None, segment: str | None = None,
          order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Judge ledger rows (output of :func:`ledger_rows`) per key in ``order``, by default that of arrival.

    Adds ``stock_after``, ``event_time`` (the key's running maximum of
    ``extracted_time`` over judged rows) and ``quarantined``, and sets ``state``
    to the verdict.  ``seeds`` is an optional ``(key, stock, event_time)`` frame
    of starting states; keys without a seed start at stock 0.  Use
    :func:`judged_only` and :func:`quarantine_of` to split the result.

    ``carry`` names the payload columns to pass through (default: every
    transaction column).  Python workers see only what is selected here, and
    the optimizer prunes everything else down to the scan, so a plan that needs
    only verdicts and times never ships item names through the fold.

    ``segment`` names a column that splits each key's rows into independent
    segments (each folded from its own seed, keyed ``(key, segment)`` in
    ``seeds``); segments of one key then run in parallel tasks.
    """
    cols = TRANSACTION_COLUMNS if carry is None else [*FOLD_CORE, *[c for c in carry if c not in FOLD_CORE]]
    extra = [F.col(segment).cast("long").alias("_segment")] if segment is not None else []
    d = rows.select(*cols, "extracted_time", *extra).withColumn("_seed", F.lit(1))
    group = ["key", "_segment"] if segment is not None else ["key"]
    if seeds is not None:
        present = d.select(*group).distinct()
        s = seeds.withColumnRenamed("segment", "_segment") if segment is not None else seeds
        s = s.join(present, group, "left_semi")
        if segment is not None:
            s = s.withColumnRenamed("_segment", "segment")
        d = d.unionByName(seed_rows(s, d))
    d = d.repartition(*group).sortWithinPartitions(*group, "_seed", *order)
    ship_package(d.sparkSession)
    return d.mapInArrow(_stock_fold, _fold_schema(d))


VERDICT_COLUMNS = ("state", "extracted_time", "stock_after", "event_time", "quarantined")


def fold_columns(txn: DataFrame) -> DataFrame:
    """The columns that decide verdicts and times, without the payload."""
    return txn.select(*FOLD_CORE, "txn_time")


def with_payload(folded: DataFrame, txn: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Join the fold's verdicts to the records they judge.

    ``columns`` names the payload wanted (default: every transaction column).  Of
    records repeated with the same ``(partition, seq)``, the one that the fold judged
    stands for all.
    """
    wanted = [c for c in TRANSACTION_COLUMNS if c != "state" and (columns is None or c in (*FOLD_CORE, *columns))]
    copies = Window.partitionBy("partition", "seq").orderBy(*REPEAT_ORDER)
    records = (
        txn.select(*dict.fromkeys([*wanted, *REPEAT_ORDER]))
        .withColumn("_copy", F.lag(F.lit(True)).over(copies))
        .filter(F.col("_copy").isNull())
        .select(*wanted)
    )
    verdicts = folded.select("partition", "seq", *VERDICT_COLUMNS)
    return records.join(verdicts, ["partition", "seq"]).select(*wanted, *VERDICT_COLUMNS)


def judged_only(folded: DataFrame) -> DataFrame:
    """The judged rows of a fold (quarantined rows removed)."""
    return folded.filter(~F.col("quarantined")).drop("quarantined")


def quarantine_reason():
    return F.when(is_unjudgeable(), "shipping_without_quantity").otherwise("stock_out_of_range")


def quarantine_of(folded: DataFrame) -> DataFrame:
    """The quarantined rows of a fold, with their reason."""
    return (
        folded.filter(F.col("quarantined"))
        .drop("quarantined", "stock_after", "event_time")
        .withColumn("reason", quarantine_reason())
    )


def stock_ledger(
    txn: DataFrame,
    *,
    seeds: DataFrame | None = None,
    partition_time_seed: DataFrame | None = None,
    require_time: bool = True,
) -> DataFrame:
    """Judge a typed transaction log.

    Output: the ledger columns (transaction as read, ``state`` as judged,
    ``stock_after``) plus ``extracted_time`` and ``event_time``.
    """
    extracted = with_extracted_time(fold_columns(txn), partition_time_seed)
    folded = judge(ledger_rows(extracted, require_time), seeds, carry=())
    return judged_only(with_payload(folded, txn))


def ledger_columns(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------------------
# Views of the judged rows
# ---------------------------------------------------------------------------


def judged_transaction():
    """The judged row as a transaction struct (state as judged)."""
    return F.struct(*[F.col(c) for c in TXN_FIELDS])


def inventory_changelog(ledger: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One inventory update per judged row: stock after it, that row's fields.

    ``keep`` names extra columns of ``ledger`` to carry along.
    """
    return ledger.select(
        "key",
        "partition",
        "seq",
        "item_id",
        "item_name",
        F.col("stock_after").alias("quantity"),
        "price",
        F.col("txn_time").alias("last_update"),
        judged_transaction().alias("latest_transaction"),
        "event_time",
        *keep,
    )


def latest_transaction(changelog: DataFrame) -> DataFrame:
    """The judged transaction of each inventory update, with its coordinates."""
    return changelog.select(
        "key", "partition", "seq", "event_time", "latest_transaction.*"
    )


def rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Judged transactions in state exactly REJECTED."""
    return transactions.filter(F.col("state") == "REJECTED")


def current_inventory(changelog: DataFrame) -> DataFrame:
    """The latest update of each key (highest seq), by partial aggregation."""
    fields = ["item_id", "item_name", "quantity", "price", "last_update", "latest_transaction", "seq"]
    latest = F.max_by(F.struct(*fields), "seq").alias("_latest")
    return changelog.groupBy("key").agg(latest).select("key", "_latest.*")


# ---------------------------------------------------------------------------
# Generic keyed fold
# ---------------------------------------------------------------------------


def keyed_fold(
    df: DataFrame,
    step: Callable[[object, dict], object],
    init: Callable[[object], object],
    state_type: T.DataType,
    *,
    key: str = "key",
    order: tuple[str, ...] = ("seq",),
    columns: tuple[str, ...] = (),
    out: str = "state",
) -> DataFrame:
    """Fold each key's rows in ``order`` from ``init(key)``; emit the state per row.

    ``step(state, row)`` returns the new state; ``row`` is a dict of ``columns``.
    Rows with a null key are dropped.  The output has ``key``, the ``order``
    columns and ``out``.  Like the stock ledger it runs as one exchange on the
    key, a sort within partitions and a streaming Arrow pass, so per-key state is
    the only memory held.
    """
    keep = [key, *order, *[c for c in columns if c not in (key, *order)]]
    d = df.filter(F.col(key).isNotNull()).select(*keep)
    d = d.repartition(key).sortWithinPartitions(key, *order)
    ship_package(d.sparkSession)
    out_schema = T.StructType(
        [d.schema[key]] + [d.schema[o] for o in order] + [T.StructField(out, state_type)]
    )
    arrow_type = to_arrow_type(state_type)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur = object()
        state = None
        for batch in batches:
            rows = batch.to_pylist()
            states = []
            for row in rows:
                k = row[key]
                if k != cur:
                    cur = k
                    state = init(k)
                state = step(state, row)
                states.append(state)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in (key, *order)]
            arrays.append(pa.array(states, arrow_type))
            yield pa.RecordBatch.from_arrays(arrays, names=[key, *order, out])

    return d.mapInArrow(run, out_schema)


def stock_step(stock: int, row: dict) -> int:
    """The ledger's state transition alone, for :func:`keyed_fold`."""
    r = row.get("request")
    q = row.get("quantity")
    if r == "SHIPPING":
        return stock if stock < q else stock - q
    if r == "ADD":
        return stock + (q or 0)
    return stock
