"""Jobs on raw logs: reading, decoding, encoding, publishing and the sinks.

Every public function takes ``(spark, tables_dir)``; jobs that write place their
outputs in a fresh folder under the session's work root unless ``out_dir`` is
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import ledger as L
from stockpulse.operators import windows as W
from stockpulse.plans.alert_jobs import BOTH
from stockpulse.plans.detection import alert_columns, alerts_for, ledger_pass, run_alert_job
from stockpulse.schemas import CHANGELOG_COLUMNS, TRANSACTION_COLUMNS
from stockpulse.session import cut, new_work_dir
from stockpulse.sources import logs
from stockpulse.sources import wire as Wire
from stockpulse.sources.sinks import run_id, write_batch
from stockpulse.sources.tables import output_log, raw_transaction_log, transactions

TRANSACTION_TOPIC = "inventory-transactions"
INVENTORY_TOPIC = "inventory"
REJECTED_TOPIC = "rejected-transactions"
ALERT_TOPIC = "potential-fraud-alert"


# ---------------------------------------------------------------------------
# Reading and decoding
# ---------------------------------------------------------------------------


def transaction_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction topic from its earliest offset, one row per record."""
    return logs.transaction_source(raw_transaction_log(spark, tables_dir))


def decode_log(raw: DataFrame) -> DataFrame:
    """Decode a transaction topic (copies once), keeping ``reason`` per record.

    Decoding runs where the records are read; copies are identical, so they
    decode identically and are dropped afterwards.
    """
    return Wire.decode_transactions(Wire.spread(raw)).dropDuplicates(["partition", "seq"])


def decode_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed transactions from the raw topic; undecodable records quarantined."""
    out_dir = out_dir or new_work_dir(spark, "decode_transactions")
    batch_id = run_id(spark, tables_dir, ("txn_log",), "decode_transactions")
    d = write_batch(decode_log(raw_transaction_log(spark, tables_dir)), out_dir, "decoded", batch_id)
    write_batch(Wire.quarantined(d), out_dir, "quarantine", batch_id)
    return Wire.decoded(d).select("partition", "seq", *[c for c in TRANSACTION_COLUMNS if c not in ("partition", "seq")])


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return Wire.spread(output_log(spark, tables_dir).filter(F.col("topic") == topic))


def decode_inventory_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed inventory updates from the inventory topic; bad records quarantined."""
    out_dir = out_dir or new_work_dir(spark, "decode_inventory_updates")
    batch_id = run_id(spark, tables_dir, ("output_log",), "decode_inventory_updates")
    d = Wire.decode_inventory_updates(_topic(spark, tables_dir, INVENTORY_TOPIC)).dropDuplicates(
        ["partition", "offset"]
    )
    d = write_batch(d, out_dir, "decoded", batch_id)
    write_batch(Wire.quarantined(d), out_dir, "quarantine", batch_id)
    return Wire.decoded(d)


def decode_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed alerts from the alert topic; bad records quarantined."""
    out_dir = out_dir or new_work_dir(spark, "decode_alerts")
    batch_id = run_id(spark, tables_dir, ("output_log",), "decode_alerts")
    d = Wire.decode_alerts(_topic(spark, tables_dir, ALERT_TOPIC)).dropDuplicates(["partition", "offset"])
    d = write_batch(d, out_dir, "decoded", batch_id)
    write_batch(Wire.quarantined(d), out_dir, "quarantine", batch_id)
    return Wire.decoded(d)


READ_OUTPUT_COLUMNS = [
    "topic", "partition", "offset", "key", "item_id", "quantity", "state", "request",
    "txn_time", "rejected_count", "message",
]


def read_outputs_of(out_log: DataFrame, out_dir: str, batch_id: str | int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decode the three output topics: (reported rows, inventory updates, quarantine).

    Each topic's records are decoded once into a table under ``out_dir``.
    """
    records = Wire.spread(out_log)
    coords = ["partition", "offset"]
    inv = Wire.decode_inventory_updates(records.filter(F.col("topic") == INVENTORY_TOPIC)).dropDuplicates(coords)
    rej = (
        Wire.decode_transactions(records.filter(F.col("topic") == REJECTED_TOPIC))
        .withColumnRenamed("seq", "offset")
        .dropDuplicates(coords)
    )
    alerts = Wire.decode_alerts(records.filter(F.col("topic") == ALERT_TOPIC)).dropDuplicates(coords)
    inv = write_batch(inv, out_dir, "decoded-inventory", batch_id)
    rej = write_batch(rej, out_dir, "decoded-rejected", batch_id)
    alerts = write_batch(alerts, out_dir, "decoded-alerts", batch_id)
    rej_rows = Wire.decoded(rej).select(
        F.lit(REJECTED_TOPIC).alias("topic"), "partition", "offset", "key", "item_id", "quantity",
        "state", "request", "txn_time",
        F.lit(None).cast("long").alias("rejected_count"), F.lit(None).cast("string").alias("message"),
    )
    alert_rows = Wire.decoded(alerts).select(
        F.lit(ALERT_TOPIC).alias("topic"), "partition", "offset", "key", "item_id",
        F.lit(None).cast("long").alias("quantity"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("request"), F.lit(None).cast("timestamp").alias("txn_time"),
        "rejected_count", "message",
    )
    quarantine = (
        Wire.quarantined(inv).select(F.lit(INVENTORY_TOPIC).alias("topic"), "partition", "offset", "reason")
        .unionByName(Wire.quarantined(rej).select(F.lit(REJECTED_TOPIC).alias("topic"), "partition", "offset", "reason"))
        .unionByName(Wire.quarantined(alerts).select(F.lit(ALERT_TOPIC).alias("topic"), "partition", "offset", "reason"))
    )
    return rej_rows.unionByName(alert_rows), Wire.decoded(inv), quarantine


def read_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected transactions and alerts held by the output topics.

    Inventory updates are decoded too (and written with the quarantine) but not
    returned.
    """
    out_dir = out_dir or new_work_dir(spark, "read_outputs")
    batch_id = run_id(spark, tables_dir, ("output_log",), "read_outputs")
    reported, inventory, quarantine = read_outputs_of(output_log(spark, tables_dir), out_dir, batch_id)
    write_batch(inventory, out_dir, "inventory", batch_id)
    write_batch(quarantine, out_dir, "quarantine", batch_id)
    return reported


# ---------------------------------------------------------------------------
# Encoding and publishing
# ---------------------------------------------------------------------------


def _distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions(spark, tables_dir).dropDuplicates(["partition", "seq"])


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions as keyed wire records."""
    return Wire.encode_transactions(_distinct_records(spark, tables_dir))


def encode_inventory_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory update as a keyed wire record."""
    changelog = L.inventory_changelog(ledger_pass(transactions(spark, tables_dir)).ledger)
    return Wire.encode_inventory_updates(changelog)


def publish_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         batch_id: str | int | None = None) -> DataFrame:
    """Append every distinct record to a transaction log folder, partition order kept."""
    out_dir = out_dir or new_work_dir(spark, "publish_transactions")
    batch_id = run_id(spark, tables_dir, ("txn_events",), "publish_transactions") if batch_id is None else batch_id
    enc = encode_records(spark, tables_dir).withColumnRenamed("seq", "source_seq")
    written = logs.publish(enc, out_dir, batch_id, ["source_seq"])
    return written.select("partition", "offset", "source_seq", "key", "value")


def restore_wire_times(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the transaction, inventory and rejection topics with 24-hour times.

    The 12-hour clock loses the half of the day; the broker's time of the record
    tells it.  Undecodable records are quarantined.
    """
    out_dir = out_dir or new_work_dir(spark, "restore_wire_times")
    batch_id = run_id(spark, tables_dir, ("txn_log", "output_log"), "restore_wire_times")
    outputs = output_log(spark, tables_dir)
    sources = {
        TRANSACTION_TOPIC: raw_transaction_log(spark, tables_dir),
        INVENTORY_TOPIC: outputs.filter(F.col("topic") == INVENTORY_TOPIC),
        REJECTED_TOPIC: outputs.filter(F.col("topic") == REJECTED_TOPIC),
    }
    topics = []
    for topic, raw in sources.items():
        raw = Wire.spread(raw)
        if topic == INVENTORY_TOPIC:
            d = Wire.decode_inventory_updates(raw, near="log_time").withColumnRenamed("offset", "seq")
            encode, time = Wire.encode_inventory_updates, "last_update"
        else:
            d = Wire.decode_transactions(raw, near="log_time")
            encode, time = Wire.encode_transactions, "txn_time"
        d = write_batch(d.dropDuplicates(["partition", "seq"]), out_dir, f"decoded-{topic}", batch_id)
        write_batch(Wire.quarantined(d), out_dir, f"quarantine-{topic}", batch_id)
        rewritten = encode(Wire.decoded(d), clock="24h", keep=(time,)).select(
            F.lit(topic).alias("topic"), "partition", F.col("seq").alias("offset"), "key",
            F.col(time).alias("wire_time"), "value",
        )
        topics.append(write_batch(rewritten, out_dir, topic, batch_id))
    return topics[0].unionByName(topics[1]).unionByName(topics[2])


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def inventory_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   batch_id: str | int | None = None) -> DataFrame:
    """Write every inventory update once; return the output read back."""
    out_dir = out_dir or new_work_dir(spark, "inventory_sink")
    batch_id = run_id(spark, tables_dir, ("txn_events",), "inventory_sink") if batch_id is None else batch_id
    changelog = L.inventory_changelog(ledger_pass(transactions(spark, tables_dir)).ledger)
    cols = [c for c in CHANGELOG_COLUMNS if c != "event_time"]
    return write_batch(changelog, out_dir, INVENTORY_TOPIC, batch_id).select(*cols)


def rejected_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  batch_id: str | int | None = None) -> DataFrame:
    """Write every rejected transaction once; return the output read back."""
    out_dir = out_dir or new_work_dir(spark, "rejected_sink")
    batch_id = run_id(spark, tables_dir, ("txn_events",), "rejected_sink") if batch_id is None else batch_id
    ledger = ledger_pass(transactions(spark, tables_dir)).ledger
    rejected = L.rejected_transactions(ledger).select(*TRANSACTION_COLUMNS)
    return write_batch(rejected, out_dir, REJECTED_TOPIC, batch_id)


def alert_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               batch_id: str | int | None = None) -> DataFrame:
    """Write the alerts of both window jobs as keyed wire records; read them back."""
    out_dir = out_dir or new_work_dir(spark, "alert_sink")
    batch_id = run_id(spark, tables_dir, ("txn_events",), "alert_sink") if batch_id is None else batch_id
    alerts = alerts_for(ledger_pass(transactions(spark, tables_dir)).ledger, BOTH)
    wired = Wire.encode_alerts(alerts, keep=("window_kind", "item_id", "window_start", "window_end",
                                             "rejected_count", "message"))
    return write_batch(wired, out_dir, ALERT_TOPIC, batch_id).select(
        "window_kind", "item_id", "window_start", "window_end", "rejected_count", "message", "value"
    )


# ---------------------------------------------------------------------------
# Alert jobs fed from the raw topic
# ---------------------------------------------------------------------------


def _raw_alert_job(spark: SparkSession, tables_dir: str, out_dir: str, spec: W.WindowSpec) -> DataFrame:
    batch_id = run_id(spark, tables_dir, ("txn_log",), "raw", spec)
    d = Wire.decode_transactions(Wire.spread(raw_transaction_log(spark, tables_dir)))
    d = write_batch(d, out_dir, "decoded", batch_id)
    write_batch(Wire.quarantined(d).dropDuplicates(["partition", "seq"]), out_dir, "decode-quarantine", batch_id)
    txn = Wire.decoded(d).select(*TRANSACTION_COLUMNS)
    return alert_columns(run_alert_job(txn, out_dir, [spec], batch_id=batch_id))


def raw_log_tumbling_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the raw topic, then the tumbling alert job on what decodes."""
    return _raw_alert_job(spark, tables_dir, out_dir or new_work_dir(spark, "raw_log_tumbling"), W.TUMBLING)


def raw_log_hopping_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the raw topic, then the hopping alert job on what decodes."""
    return _raw_alert_job(spark, tables_dir, out_dir or new_work_dir(spark, "raw_log_hopping"), W.HOPPING)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined and refused records per source and reason.

    Sources: undecodable transaction-topic and output-topic records, SHIPPING
    rows without quantity in the typed log, and refused request elements or
    bodies.  Each source is reduced to counts before the union.
    """
    from stockpulse.plans.ingest import request_error_report

    def refused(decoded: DataFrame, source: str, *record: str) -> DataFrame:
        # Written before the filter, which would otherwise parse every record again for each test.
        reasons = cut(decoded.select(*record, "reason").dropDuplicates(list(record)))
        counts = Wire.quarantined(reasons).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
        return counts.withColumn("source", F.lit(source))

    out = refused(Wire.decode_transactions(Wire.spread(raw_transaction_log(spark, tables_dir))),
                  "txn_log", "partition", "seq")
    per_topic = [
        refused(decode(_topic(spark, tables_dir, topic)), f"output_log:{topic}", "partition", offset)
        for topic, decode, offset in (
            (INVENTORY_TOPIC, Wire.decode_inventory_updates, "offset"),
            (ALERT_TOPIC, Wire.decode_alerts, "offset"),
            (REJECTED_TOPIC, Wire.decode_transactions, "seq"),
        )
    ]
    shipments = L.quarantine_of(ledger_pass(transactions(spark, tables_dir), carry=()).folded).groupBy(
        "reason"
    ).agg(F.count(F.lit(1)).alias("records"))
    requests = request_error_report(spark, tables_dir).groupBy(F.col("error").alias("reason")).agg(
        F.sum("requests").alias("records")
    )
    for part in [*per_topic, shipments.withColumn("source", F.lit("txn_events")),
                 requests.withColumn("source", F.lit("request_bodies"))]:
        out = out.unionByName(part)
    return out.select("source", "reason", F.col("records").cast("long").alias("records"))
