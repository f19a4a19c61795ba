"""Ledger queries and jobs over the typed transaction log.

Every public function takes ``(spark, tables_dir)`` and reads the tables it
names from that folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.operators import ledger as L
from stockpulse.operators import windows as W
from stockpulse.plans.detection import ledger_pass
from stockpulse.schemas import CHANGELOG_COLUMNS, LEDGER_COLUMNS, SNAPSHOT_COLUMNS
from stockpulse.session import new_work_dir
from stockpulse.sources.sinks import run_id, write_batch
from stockpulse.sources.snapshots import publish_snapshot
from stockpulse.sources.tables import inventory_snapshot, transactions


def _ledger(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] | None = None) -> DataFrame:
    return ledger_pass(transactions(spark, tables_dir), carry=carry).ledger


def stock_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every judged record with its verdict and the stock after it.

    Records that can't be judged are written as ``quarantine`` with their reason.
    """
    out_dir = out_dir or new_work_dir(spark, "stock_ledger")
    batch_id = run_id(spark, tables_dir, ("txn_events",), "stock_ledger")
    folded = write_batch(ledger_pass(transactions(spark, tables_dir)).folded, out_dir, "ledger", batch_id,
                         partition_by=("quarantined",))
    write_batch(L.quarantine_of(folded), out_dir, "quarantine", batch_id)
    return L.judged_only(folded).select(*LEDGER_COLUMNS)


def inventory_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One inventory update per judged record."""
    return L.inventory_changelog(_ledger(spark, tables_dir))


def current_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest inventory state of each key after the whole log."""
    return L.current_inventory(L.inventory_changelog(_ledger(spark, tables_dir)))


def latest_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The judged transaction of each update, with its record and time columns."""
    return L.latest_transaction(L.inventory_changelog(_ledger(spark, tables_dir)))


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judged transactions in state REJECTED."""
    return L.rejected_transactions(latest_transaction(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload time, partition-time fallback and the key's running maximum."""
    return _ledger(spark, tables_dir, carry=("txn_time",)).select(
        "partition", "seq", "key", "txn_time", "extracted_time", "event_time"
    )


def windowed_count(spark: SparkSession, tables_dir: str, size_s: int = 20, hop_s: int = 20) -> DataFrame:
    """Rejections per key and window, with no lateness or closing rule."""
    rejected = L.rejected_transactions(_ledger(spark, tables_dir, carry=()))
    return W.plain_window_counts(rejected, size_s, hop_s)


def keyed_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic keyed fold running the stock transition: stock after each record."""
    extracted = L.with_extracted_time(transactions(spark, tables_dir))
    rows = L.judgeable_rows(extracted)
    return L.keyed_fold(
        rows,
        L.stock_step,
        lambda key: 0,
        T.LongType(),
        order=("seq", "partition"),
        columns=("request", "quantity"),
        out="stock",
    )


def item_ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key reconciliation totals of the ledger."""
    led = _ledger(spark, tables_dir, carry=())
    ship_ok = (F.col("request") == "SHIPPING") & (F.col("state") == "APPROVED")
    rej_ship = (F.col("request") == "SHIPPING") & (F.col("state") == "REJECTED")
    return led.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("request") == "ADD", F.col("quantity"))), F.lit(0)).cast("long").alias(
            "added_qty"
        ),
        F.coalesce(F.sum(F.when(ship_ok, F.col("quantity"))), F.lit(0)).cast("long").alias("shipped_qty"),
        F.count(F.when(F.col("state") == "APPROVED", 1)).alias("approved"),
        F.count(F.when(F.col("state") == "REJECTED", 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(rej_ship, F.col("quantity"))), F.lit(0)).cast("long").alias("rejected_qty"),
        F.max_by("stock_after", "seq").alias("final_stock"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def hourly_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved and rejected shipments per key and event-time hour."""
    led = _ledger(spark, tables_dir, carry=()).filter(
        (F.col("request") == "SHIPPING") | (F.col("state") == "REJECTED")
    )
    return led.groupBy("key", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.when((F.col("request") == "SHIPPING") & (F.col("state") == "APPROVED"), 1)).alias("approved"),
        F.count(F.when(F.col("state") == "REJECTED", 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("state") == "REJECTED", F.col("quantity"))), F.lit(0))
        .cast("long")
        .alias("rejected_qty"),
    )


DEFAULT_AS_OF = dt.datetime(2026, 5, 4, 10, 0, 0, tzinfo=dt.timezone.utc)


def inventory_as_of_of(changelog: DataFrame, as_of) -> DataFrame:
    """Each key's latest update with ``event_time <= as_of``."""
    fields = ["seq", "event_time", "item_name", "quantity", "price", "latest_transaction"]
    return (
        changelog.filter(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
        .groupBy("key")
        .agg(F.max_by(F.struct(*fields), "seq").alias("_s"))
        .select("key", "_s.*")
    )


def inventory_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each item's inventory state as of an event time."""
    return inventory_as_of_of(L.inventory_changelog(_ledger(spark, tables_dir)), as_of)


def ledger_only(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                batch_id: str | int | None = None) -> DataFrame:
    """Ledger without windows, stamped with processing time.

    Writes ``ledger`` (inventory updates and quarantined shipments, one
    partitioned write), ``update-log`` (a line per update) and
    ``rejected-transactions`` under ``out_dir``, and returns the inventory
    updates.  Update, rejection and quarantine totals are observed as the
    ``ledger_log`` metrics of the write.
    """
    out_dir = out_dir or new_work_dir(spark, "ledger_only")
    batch_id = run_id(spark, tables_dir, ("txn_events",), "ledger_only") if batch_id is None else batch_id
    folded = ledger_pass(transactions(spark, tables_dir), require_time=False).folded.withColumn(
        "output", F.when(F.col("quarantined"), F.lit("quarantine")).otherwise(F.lit("inventory"))
    )
    records = (
        L.inventory_changelog(folded, keep=("output",))
        .drop("event_time")
        .withColumn("processing_time", F.current_timestamp())
        .observe(
            "ledger_log",
            F.count(F.when(F.col("output") == "inventory", 1)).alias("updates"),
            F.count(F.when(F.col("latest_transaction.state") == "REJECTED", 1)).alias("rejections"),
            F.count(F.when(F.col("output") == "quarantine", 1)).alias("quarantined"),
        )
    )
    written = write_batch(records, out_dir, "ledger", batch_id, partition_by=("output",))
    written = written.filter("output = 'inventory'").drop("output")
    write_batch(update_log(written), out_dir, "update-log", batch_id)
    judged = written.select("key", "partition", "seq", "processing_time", "latest_transaction.*")
    write_batch(L.rejected_transactions(judged), out_dir, "rejected-transactions", batch_id)
    return written


def update_log(updates: DataFrame) -> DataFrame:
    """One log line per inventory update: item, verdict and stock after it."""
    t = "latest_transaction"
    line = F.format_string(
        "itemId %s %s %s of %s -> %s, stock now %s",
        F.col("item_id"), F.col(f"{t}.request"), F.col(f"{t}.quantity"), F.col("item_name"),
        F.col(f"{t}.state"), F.col("quantity"),
    )
    return updates.select("key", "partition", "seq", "processing_time", line.alias("line"))


# ---------------------------------------------------------------------------
# Resuming from a saved snapshot
# ---------------------------------------------------------------------------


def committed_offsets(snapshot: DataFrame) -> DataFrame:
    """``(partition, committed_seq)``: the highest committed offset per partition."""
    return snapshot.groupBy("partition").agg(F.max("committed_seq").alias("committed_seq"))


def resume_ledger_of(txn: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Judge the records after each partition's committed offset, from saved stock.

    Records at or below the committed offset were applied before the stop: they
    are skipped but still advance the partition time used as a null-time
    fallback.  Keys in the snapshot start from its quantity and event time.
    """
    extracted = L.with_extracted_time(L.fold_columns(txn))
    offsets = committed_offsets(snapshot)
    fresh = extracted.join(offsets, "partition", "left").filter(
        F.col("committed_seq").isNull() | (F.col("seq") > F.col("committed_seq"))
    ).drop("committed_seq")
    seeds = snapshot.select(
        F.col("item_id").alias("key"),
        F.col("quantity").alias("stock"),
        F.col("last_update").alias("event_time"),
    )
    return L.judged_only(L.with_payload(L.judge(L.ledger_rows(fresh), seeds, carry=()), txn))


def resume_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  batch_id: str | int | None = None) -> DataFrame:
    """Resume the ledger after a stop; writes new updates and the next snapshot."""
    out_dir = out_dir or new_work_dir(spark, "resume_ledger")
    batch_id = run_id(spark, tables_dir, ("txn_events", "inventory_snapshot"), "resume_ledger") if batch_id is None else batch_id
    txn = transactions(spark, tables_dir)
    snapshot = inventory_snapshot(spark, tables_dir)
    judged = resume_ledger_of(txn, snapshot)
    judged = write_batch(judged, out_dir, "judged", batch_id)
    changelog = write_batch(L.inventory_changelog(judged), out_dir, "inventory", batch_id)
    publish_snapshot(snapshot_upsert_of(snapshot, changelog, txn), f"{out_dir}/snapshot")
    return judged.select(*LEDGER_COLUMNS)


def snapshot_upsert_of(snapshot: DataFrame, changelog: DataFrame, txn: DataFrame) -> DataFrame:
    """Merge the saved snapshot with the resumed updates into the next snapshot."""
    latest = (
        changelog.groupBy("key")
        .agg(F.max_by(F.struct(*[c for c in CHANGELOG_COLUMNS if c != "key"]), "seq").alias("_u"))
        .select(
            F.col("key").alias("item_id"),
            F.col("_u.partition").alias("partition"),
            F.col("_u.item_name").alias("item_name"),
            F.col("_u.quantity").alias("quantity"),
            F.col("_u.price").alias("price"),
            F.col("_u.last_update").alias("last_update"),
            F.col("_u.latest_transaction").alias("latest_transaction"),
        )
    )
    kept = snapshot.join(latest.select("item_id"), "item_id", "left_anti").drop("committed_seq")
    merged = latest.unionByName(kept.select(*latest.columns))
    seen = txn.groupBy("partition").agg(F.max("seq").alias("_seen"))
    offsets = committed_offsets(snapshot).join(seen, "partition", "full").select(
        "partition", F.greatest("committed_seq", "_seen").alias("committed_seq")
    )
    return merged.join(offsets, "partition", "left").select(*SNAPSHOT_COLUMNS)


def snapshot_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resume, then publish the merged snapshot with new committed offsets."""
    out_dir = out_dir or new_work_dir(spark, "snapshot_upsert")
    txn = transactions(spark, tables_dir)
    snapshot = inventory_snapshot(spark, tables_dir)
    changelog = L.inventory_changelog(resume_ledger_of(txn, snapshot))
    path = publish_snapshot(snapshot_upsert_of(snapshot, changelog, txn), f"{out_dir}/snapshot")
    return spark.read.parquet(path)



def hot_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: judged rows and rejections, their shares of the whole ledger,
    and the item's rank by rows.

    An item's ledger is folded serially, so the items at the top of this report
    bound the run time of the fold stage; operators use it to spot them.

    Ranks and totals come from a histogram of the per-item row counts: items
    with equal counts share a rank, and a count can take at most sqrt(2 * rows)
    distinct values, so only that small table is ordered (in one task) and
    joined back; the per-item table itself is never gathered into one task.
    """
    from pyspark.sql import Window

    per_item = _ledger(spark, tables_dir, carry=()).groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("state") == "REJECTED", 1)).alias("rejections"),
    )
    hist = per_item.groupBy("rows").agg(
        F.count(F.lit(1)).alias("items"), F.sum("rejections").alias("rejections_at")
    )
    higher = Window.orderBy(F.desc("rows")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    hist = hist.select(
        "rows",
        (F.coalesce(F.sum("items").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum(F.col("rows") * F.col("items")).over(everything).alias("total_rows"),
        F.sum("rejections_at").over(everything).alias("total_rejections"),
    )
    return per_item.join(hist, "rows").select(
        "key",
        "rows",
        "rejections",
        (F.col("rows") / F.col("total_rows")).alias("row_share"),
        (F.col("rejections") / F.col("total_rejections")).alias("rejection_share"),
        "rank",
    )


def snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each saved snapshot row with the stock the log itself reaches.

    The log is judged from empty stock up to each partition's committed offset
    (the records the snapshot claims to have applied); one row per item in the
    snapshot or in that replay, with both stocks and their difference
    (``drift``; null when either side is missing).
    """
    txn = transactions(spark, tables_dir)
    snapshot = inventory_snapshot(spark, tables_dir)
    applied = txn.join(F.broadcast(committed_offsets(snapshot)), "partition").filter(
        F.col("seq") <= F.col("committed_seq")
    ).drop("committed_seq")
    replayed = ledger_pass(applied, carry=()).ledger.groupBy("key").agg(
        F.max_by("stock_after", "seq").alias("replayed_quantity")
    ).withColumnRenamed("key", "item_id")
    saved = snapshot.select("item_id", "partition", F.col("quantity").alias("snapshot_quantity"))
    return saved.join(replayed, "item_id", "full").select(
        "item_id",
        "partition",
        "snapshot_quantity",
        "replayed_quantity",
        (F.col("snapshot_quantity") - F.col("replayed_quantity")).alias("drift"),
    )


def segments_from_snapshots(extracted: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Tag each record with the snapshot segment it belongs to.

    A record's segment is the highest committed offset of its partition below
    its seq (``-1`` before the first snapshot); a record at an offset belongs
    to the snapshot taken there.  The snapshot offsets enter as marker rows and
    a two-level running maximum over each partition carries them forward, so
    no range join is needed and no partition is sorted in one task.
    """
    from stockpulse.operators.clock import running_max

    markers = snapshots.select("partition", F.col("committed_seq").alias("seq")).distinct().select(
        "partition", "seq", F.col("seq").alias("_mark"), F.lit(1).alias("_is_marker")
    )
    rows = extracted.withColumn("_mark", F.lit(None).cast("long")).withColumn("_is_marker", F.lit(0))
    both = rows.unionByName(markers, allowMissingColumns=True)
    tagged = running_max(both, "_mark", "_segment_start", inclusive=True, tiebreak=("_is_marker",))
    return (
        tagged.filter(F.col("_is_marker") == 0)
        .withColumn("segment", F.coalesce("_segment_start", F.lit(-1)).cast("long"))
        .drop("_mark", "_is_marker", "_segment_start")
    )


def segmented_ledger_of(txn: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The ledger folded in independent segments between saved snapshots.

    ``snapshots`` holds saved stock at several committed offsets (columns of
    ``inventory_snapshot``, several rows per item).  Each item's rows between
    two snapshots fold from the stock the earlier one saved (0 when the item is
    absent from it, as on a resume), so one item's history spreads over as many
    tasks as it has segments.  With complete snapshots the result equals the
    ledger folded from the start.
    """
    extracted = L.with_extracted_time(L.fold_columns(txn))
    rows = segments_from_snapshots(L.ledger_rows(extracted), snapshots)
    seeds = snapshots.select(
        F.col("item_id").alias("key"),
        F.col("committed_seq").cast("long").alias("segment"),
        F.col("quantity").alias("stock"),
        F.col("last_update").alias("event_time"),
    )
    return L.judged_only(L.with_payload(L.judge(rows, seeds, carry=(), segment="segment"), txn))


def segmented_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger folded in independent segments split at the saved snapshot.

    Records up to each partition's committed offset fold from empty stock;
    later ones fold from the saved stock (as on a resume).  The two segments of
    an item run in separate tasks; with a history of complete snapshots the
    same plan splits a hot item's history many ways.
    """
    return segmented_ledger_of(transactions(spark, tables_dir), inventory_snapshot(spark, tables_dir)).select(
        *LEDGER_COLUMNS
    )
