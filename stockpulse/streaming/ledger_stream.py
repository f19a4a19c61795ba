"""The ledger and alert jobs on Structured Streaming.

Spark moves a watermark once per micro-batch, while lateness here is judged per record
against the partition's stream time: a late record in the same micro-batch as the one
that closes its window must not count, and the ledger itself must never drop a record
for lateness.  So stock, clocks and open windows are keyed state (see
:mod:`stockpulse.streaming.stateful`), and results don't depend on how the input is cut
into micro-batches.

A micro-batch is written once per batch id, as the table ``ledger``; all other outputs
come from that table, never from a second run of the stateful steps.  A replayed
micro-batch therefore adds nothing, and a stopped query resumes from its checkpoint with
nothing missing and nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators import alerts as A
from stockpulse.operators import ledger as L
from stockpulse.operators import windows as W
from stockpulse.plans.detection import Send, changelog_rejections, send_topics, topic_records
from stockpulse.schemas import (
    CHANGELOG_COLUMNS,
    CHANGELOG_SCHEMA,
    CURRENT_INVENTORY_COLUMNS,
    SNAPSHOT_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)
from stockpulse.sources.sinks import read_output, write_batch
from stockpulse.streaming import stateful as S
from stockpulse.streaming.packs import unpacked

WINDOW_FIELDS = T.StructType([
    T.StructField("window_kind", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rejected_count", T.LongType()),
])

LEDGER_OUTPUT = T.StructType([*CHANGELOG_SCHEMA.fields, *WINDOW_FIELDS.fields, T.StructField("output", T.StringType())])


@dataclass
class StreamOutputs:
    """What a streaming ledger job writes beside its ``ledger`` table.

    ``specs`` are the windows to count rejections in; without any, no window state is
    kept.  ``topics`` writes updates, rejections and alerts as keyed wire records, and
    ``send(topic, records)`` is called with each topic's records of a micro-batch.
    """

    specs: list = field(default_factory=lambda: [W.HOPPING])
    threshold: int = A.DEFAULT_THRESHOLD
    topics: bool = False
    send: Send | None = None


def run_query(writer, checkpoint_dir: str, every: str | None) -> StreamingQuery:
    """Start a query: over the input at hand, or without end if ``every`` names an interval."""
    writer = writer.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/query")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _as_ledger(batch: DataFrame) -> DataFrame:
    """One micro-batch of judged records and closed windows, as rows of ``ledger``."""
    if "window_kind" not in batch.columns:
        batch = batch.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in S.CLOSED])
    rows = batch.select(
        "key", "partition", "seq", "details.*", "request", "quantity", "state", "stock_after",
        F.timestamp_micros("txn_us").alias("txn_time"),
        F.timestamp_micros("event_us").alias("event_time"),
        "window_kind",
        F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros("window_end_us").alias("window_end"),
        "rejected_count",
        F.when(F.col("window_kind").isNotNull(), "windows").when(F.col("quarantined"), "quarantine")
        .otherwise("inventory").alias("output"),
    )
    return L.inventory_changelog(rows, keep=(*WINDOW_FIELDS.fieldNames(), "output"))


def _inventory(written: DataFrame) -> DataFrame:
    return written.filter("output = 'inventory'").select(*CHANGELOG_COLUMNS)


def _windows(written: DataFrame) -> DataFrame:
    return written.filter("output = 'windows'").select("key", *WINDOW_FIELDS.fieldNames())


def write_micro_batch(batch: DataFrame, batch_id: int, out_dir: str, outputs: StreamOutputs) -> None:
    """Write one micro-batch of judged records: the ledger, rejections, alerts and topics."""
    written = write_batch(_as_ledger(batch), out_dir, "ledger", batch_id, partition_by=("output",))
    changelog = _inventory(written)
    rejected = changelog_rejections(changelog).select(*TRANSACTION_COLUMNS, "event_time")
    write_batch(rejected, out_dir, "rejected-transactions", batch_id)
    alerts = A.format_alerts(A.threshold_filter(_windows(written), outputs.threshold))
    alerts = write_batch(alerts, out_dir, "potential-fraud-alert", batch_id)
    if outputs.topics or outputs.send:
        topics = write_batch(topic_records(changelog, alerts), out_dir, "topics", batch_id, partition_by=("topic",))
        if outputs.send:
            send_topics(topics, outputs.send)


def start_ledger_stream(stream: DataFrame, checkpoint_dir: str, out_dir: str, outputs: StreamOutputs,
                        *, every: str | None = None) -> StreamingQuery:
    """Start the streaming ledger over a stream of typed transactions.

    It takes in what is there and stops, or runs until stopped with a micro-batch
    ``every`` interval.  Started again with the same ``checkpoint_dir``, it resumes after
    the last complete micro-batch.
    """
    judged = S.judged_stream(stream, outputs.specs)
    with S.state_store(stream.sparkSession, checkpoint_dir):
        return run_query(judged.writeStream.foreachBatch(
            lambda batch, batch_id: write_micro_batch(batch, batch_id, out_dir, outputs)), checkpoint_dir, every)


def ledger_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LEDGER_OUTPUT).parquet(f"{out_dir.rstrip('/')}/ledger")


def inventory_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every inventory update that the stream wrote."""
    return _inventory(ledger_output(spark, out_dir))


def quarantine_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records that could not be judged, as read, with the reason."""
    held = ledger_output(spark, out_dir).filter("output = 'quarantine'")
    records = held.select("key", "partition", "seq", "latest_transaction.*")
    return records.withColumn("reason", L.quarantine_reason())


def window_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window that closed with rejections in it, with its final count."""
    return _windows(ledger_output(spark, out_dir))


def transactions_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of typed transaction files (Parquet) in arrival order."""
    return (
        spark.readStream.schema(TRANSACTION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


# ---------------------------------------------------------------------------
# Current inventory
# ---------------------------------------------------------------------------


def inventory_updates_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The inventory updates that a streaming ledger appends, as a stream."""
    return spark.readStream.schema(CHANGELOG_SCHEMA).parquet(f"{out_dir.rstrip('/')}/ledger/batch_id=*/output=inventory")


def start_inventory_stream(updates: DataFrame, checkpoint_dir: str, out_dir: str,
                           *, every: str | None = None) -> StreamingQuery:
    """Keep the latest update of each item, in update mode.

    A micro-batch writes only the items it changed, so its cost doesn't grow with the
    number of items.  The updates may come in any order and more than once.
    """
    latest = L.current_inventory(updates)
    with S.state_store(updates.sparkSession, checkpoint_dir):
        return run_query(latest.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: write_batch(batch, out_dir, "current-inventory", batch_id)), checkpoint_dir, every)


def current_inventory(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per item: the newest that a micro-batch wrote."""
    rows = read_output(spark, out_dir, "current-inventory").select(*CURRENT_INVENTORY_COLUMNS)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c != "key"]), "seq").alias("_newest")
    return rows.groupBy("key").agg(newest).select("key", "_newest.*")


def start_watermark_stream(updates: DataFrame, checkpoint_dir: str, out_dir: str, spec: W.WindowSpec,
                           *, every: str | None = None) -> StreamingQuery:
    """Count a stream of inventory updates' rejections in windows that a watermark closes.

    See :func:`stockpulse.operators.windows.watermarked_counts` for what differs from the
    exact counts of :func:`start_ledger_stream`.
    """
    counts = W.watermarked_counts(changelog_rejections(updates).select("key", "event_time"), spec)
    with S.state_store(updates.sparkSession, checkpoint_dir):
        return run_query(counts.writeStream.outputMode("append").foreachBatch(
            lambda batch, batch_id: write_batch(batch, out_dir, "watermark-counts", batch_id)), checkpoint_dir, every)


# ---------------------------------------------------------------------------
# From a stopped stream to a snapshot
# ---------------------------------------------------------------------------


def _state(spark: SparkSession, checkpoint_dir: str, variable: str, *values: str) -> DataFrame:
    """A state variable's keys and values after the last complete micro-batch."""
    query = f"{checkpoint_dir.rstrip('/')}/query"
    steps = spark.read.format("state-metadata").load(query)
    step = steps.filter(F.col("operatorProperties").contains(f'"{variable}"')).first()["operatorId"]
    with S.state_store(spark, checkpoint_dir):
        return (
            spark.read.format("statestore").option("operatorId", step).option("stateVarName", variable).load(query)
            .select("key.*", *values or ("value.*",))
        )


def saved_stock(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The stock held by a stopped stream's state, as an inventory snapshot.

    One row per item with a judged record.  ``committed_seq`` is the highest offset that
    the stream has read in the item's partition, so a ledger resumed from the snapshot
    judges exactly the records that the stream has not seen.
    """
    drawers = _state(spark, checkpoint_dir, "drawers", "user_map_value.items")
    with S.code_sent_along():
        items = unpacked(drawers, {"items": S.ITEM_STATE}, S.ITEM_STATE)
    items = items.select(
        F.col("item").alias("item_id"),
        F.col("last.partition").alias("partition"),
        F.col("last.details.item_name").alias("item_name"),
        F.col("stock").alias("quantity"),
        F.col("last.details.price").alias("price"),
        F.timestamp_micros("last.txn_us").alias("last_update"),
        F.struct(
            "last.details.item_id", "last.details.item_name", "last.quantity", "last.details.price",
            "last.details.txn_count", F.timestamp_micros("last.txn_us").alias("txn_time"), "last.state", "last.request",
        ).alias("latest_transaction"),
    )
    read = _state(spark, checkpoint_dir, "clock").select("partition", F.col("max_seq").alias("committed_seq"))
    return items.join(read, "partition").select(*SNAPSHOT_COLUMNS)
