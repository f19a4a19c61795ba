"""Ledger-to-alert composition shared by the batch and streaming jobs.

Physical plan of one alert job over a transaction log:

1. exchange on ``(partition, seq bucket)``: drop copies, partition-time fallback;
2. exchange on ``key``: the ledger fold over its own few columns; its verdicts join
   the full rows on ``(partition, seq)``, written once as inventory updates and
   quarantined shipments (a lineage cut every later stage reads back);
3. exchange on ``(partition, seq bucket)`` of the rejected rows: stream time;
4. two generators expand each rejected row into its windows, partial count,
   exchange on ``(kind, key, window)``, final count; the per-partition closing
   times join as a broadcast once their size is known.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.operators import alerts as A
from stockpulse.operators import ledger as L
from stockpulse.operators import windows as W
from stockpulse.schemas import ALERT_COLUMNS, CHANGELOG_SCHEMA
from stockpulse.sources import wire as Wire
from stockpulse.sources.sinks import batch_path, write_batch

TOPICS = ("inventory", "rejected-transactions", "potential-fraud-alert")
# Takes a topic's name and its records.
Send = Callable[[str, DataFrame], None]


@dataclass
class LedgerPass:
    folded: DataFrame  # every keyed, timely row through the fold (with ``quarantined``)
    ledger: DataFrame  # judged rows: ledger columns + extracted_time, event_time
    quarantine: DataFrame  # keyed SHIPPING rows without quantity


def ledger_pass(
    txn: DataFrame,
    *,
    seeds: DataFrame | None = None,
    partition_time_seed: DataFrame | None = None,
    require_time: bool = True,
    carry: tuple[str, ...] | None = None,
) -> LedgerPass:
    """Partition time, the fold, then the payload.

    ``carry`` names the payload columns wanted (default: all).  Without any, or with
    ``txn_time`` alone, which the fold's rows hold anyway, no full row is read.
    """
    extracted = L.with_extracted_time(L.fold_columns(txn), partition_time_seed)
    rows = L.ledger_rows(extracted, require_time)
    if carry is not None and set(carry) <= {"txn_time"}:
        folded = L.judge(rows, seeds, carry)
    else:
        folded = L.with_payload(L.judge(rows, seeds, carry=()), txn, carry)
    return LedgerPass(folded, L.judged_only(folded), L.quarantine_of(folded))


def window_counts_for(ledger: DataFrame, specs: list[W.WindowSpec], flush: bool = False,
                      stream_seed: DataFrame | None = None, checkpoint: bool = True) -> DataFrame:
    """Final (or, with ``flush``, all) window counts of every spec, unioned."""
    return W.final_window_counts(W.prepare_rejections(ledger, stream_seed, checkpoint), specs, flush)


def alerts_for(ledger: DataFrame, specs: list[W.WindowSpec], threshold: int = A.DEFAULT_THRESHOLD,
               flush: bool = False, checkpoint: bool = True) -> DataFrame:
    """Alerts (``window_kind`` + alert columns, ``closed`` when flushing)."""
    counts = A.threshold_filter(window_counts_for(ledger, specs, flush, checkpoint=checkpoint), threshold)
    return A.format_alerts(counts, ("closed",) if flush else ())


def changelog_rejections(changelog: DataFrame) -> DataFrame:
    """Rejected transactions recovered from written inventory updates."""
    return L.rejected_transactions(L.latest_transaction(changelog))


def topic_records(changelog: DataFrame, alerts: DataFrame) -> DataFrame:
    """Updates, rejections and alerts as records of their topics, in the log's order.

    An alert's window start stands beside the record, since equal alerts of several
    windows have equal values.
    """
    def of(topic: str, records: DataFrame) -> DataFrame:
        missing = {"partition": "int", "seq": "long", "window_start": "timestamp"}
        return records.select(
            F.lit(topic).alias("topic"),
            *[F.col(c) if c in records.columns else F.lit(None).cast(t).alias(c) for c, t in missing.items()],
            "key",
            "value",
        )

    updates = of(TOPICS[0], Wire.encode_inventory_updates(changelog))
    rejections = of(TOPICS[1], Wire.encode_transactions(changelog_rejections(changelog)))
    records = updates.unionByName(rejections).unionByName(
        of(TOPICS[2], Wire.encode_alerts(alerts, keep=("window_start",)))
    )
    order = ["topic", "partition", "seq", "window_start"]
    return records.repartitionByRange(*order).sortWithinPartitions(*order)


def send_topics(topics: DataFrame, send: Send) -> None:
    """Hand the records of each topic to ``send``."""
    for topic in TOPICS:
        send(topic, topics.filter(F.col("topic") == topic))


def run_alert_job(
    txn: DataFrame,
    out_dir: str,
    specs: list[W.WindowSpec],
    threshold: int = A.DEFAULT_THRESHOLD,
    *,
    batch_id: str | int,
    send: Send | None = None,
) -> DataFrame:
    """Judge, write the three outputs and the quarantine, return the alerts.

    Outputs under ``out_dir``, each written once per batch id: ``ledger``
    (every inventory update, ``output=inventory``, and every quarantined
    shipment, ``output=quarantine``, from a single write of the fold),
    ``rejected-transactions`` and ``potential-fraud-alert``.  Use
    :func:`inventory_output` and :func:`quarantine_output` to read the first.
    With ``send``, their wire records are handed on too; a rerun hands them on again.
    """
    folded = ledger_pass(txn).folded.withColumn(
        "output", F.when(F.col("quarantined"), F.lit("quarantine")).otherwise(F.lit("inventory"))
    )
    written = write_batch(L.inventory_changelog(folded, keep=("output",)), out_dir, "ledger", batch_id,
                          partition_by=("output",))
    changelog = written.filter("output = 'inventory'").drop("output")
    rejected = write_batch(changelog_rejections(changelog), out_dir, "rejected-transactions", batch_id)
    judged = rejected.select("key", "partition", "seq", "event_time", "state")
    alerts = alerts_for(judged, specs, threshold, checkpoint=False)
    alerts = write_batch(alerts, out_dir, "potential-fraud-alert", batch_id)
    if send:
        send_topics(topic_records(changelog, alerts), send)
    return alerts


def _ledger_output(spark, out_dir: str, batch_id, output: str) -> DataFrame:
    written = spark.read.schema(T.StructType([*CHANGELOG_SCHEMA.fields, T.StructField("output", T.StringType())]))
    return written.parquet(batch_path(out_dir, "ledger", batch_id)).filter(F.col("output") == output).drop("output")


def inventory_output(spark, out_dir: str, batch_id: str | int) -> DataFrame:
    """The inventory updates an alert job wrote."""
    return _ledger_output(spark, out_dir, batch_id, "inventory")


def quarantine_output(spark, out_dir: str, batch_id: str | int) -> DataFrame:
    """The quarantined shipments an alert job wrote (stock unchanged, as read)."""
    return _ledger_output(spark, out_dir, batch_id, "quarantine")


def alert_columns(alerts: DataFrame) -> DataFrame:
    return alerts.select(*ALERT_COLUMNS)
