"""Reports that explain what the ledger and the alerts did.

Every public function takes ``(spark, tables_dir)`` and reads the tables it
names from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators import alerts as A
from stockpulse.operators import ledger as L
from stockpulse.operators import windows as W
from stockpulse.plans.alert_jobs import with_episodes
from stockpulse.plans.detection import ledger_pass
from stockpulse.schemas import TRANSACTION_COLUMNS
from stockpulse.session import cut
from stockpulse.sources.tables import inventory_snapshot_history, transactions


# Records of one item are summed in runs of this many offsets, so that a busy item spreads over tasks.
OFFSETS_PER_RUN = 1 << 16


def incident_members(rejected: DataFrame, threshold: int = A.DEFAULT_THRESHOLD) -> DataFrame:
    """``(partition, seq, episode_start, episode_end)`` of the rejections that each incident's alerts counted."""
    timed = W.prepare_rejections(rejected, checkpoint=False)
    alerts = A.threshold_filter(W.final_window_counts(timed, [W.HOPPING]), threshold)
    episodes = with_episodes(alerts.withColumnRenamed("key", "item_id"))
    whole = Window.partitionBy("item_id", "_episode")
    windows = episodes.select(
        F.col("item_id").alias("key"),
        "window_start",
        F.min("window_start").over(whole).alias("episode_start"),
        F.max("window_end").over(whole).alias("episode_end"),
    )
    counted = W.window_pairs(timed.rejected, W.HOPPING).filter("on_time").join(windows, ["key", "window_start"])
    return counted.groupBy("partition", "seq").agg(
        F.min("episode_start").alias("episode_start"), F.min("episode_end").alias("episode_end")
    )


def incident_transactions_of(txn: DataFrame, threshold: int = A.DEFAULT_THRESHOLD) -> DataFrame:
    """The rejected transactions that the alerts of each incident counted.

    An incident is a run of overlapping hopping alerts of one item.  A transaction
    belongs to it if one of its windows was still open when the transaction arrived.
    """
    ledger = ledger_pass(txn, carry=("item_name", "price", "txn_time")).ledger
    rejected = cut(L.rejected_transactions(ledger))
    members = incident_members(rejected, threshold)
    return rejected.join(members, ["partition", "seq"]).select(
        F.col("key").alias("item_id"), "episode_start", "episode_end", "partition", "seq", "event_time",
        "item_name", "quantity", "price", "txn_time", "stock_after",
    )


def incident_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every incident, the rejected transactions behind it."""
    return incident_transactions_of(transactions(spark, tables_dir))


def _outcome(txn: DataFrame, stock: str, rejected: str) -> DataFrame:
    return ledger_pass(txn, carry=()).ledger.groupBy("key").agg(
        F.max_by("stock_after", "seq").alias(stock),
        F.count(F.when(F.col("state") == "REJECTED", 1)).alias(rejected),
    )


def resend_impact_of(txn: DataFrame) -> DataFrame:
    """Stock and rejections of each key with resent records, and without them.

    A resend has its own offset but is otherwise equal to an earlier record of its
    partition.  One aggregation finds the first record of each content, which is
    both the log without resends and, by its counts, the number of resends.
    """
    content = [c for c in TRANSACTION_COLUMNS if c != "seq"]
    records = txn.select(*TRANSACTION_COLUMNS).dropDuplicates(["partition", "seq"])
    once = cut(records.groupBy(*content).agg(F.min("seq").alias("seq"), (F.count(F.lit(1)) - 1).alias("_resends")))
    resends = once.groupBy("key").agg(F.sum("_resends").alias("resends"))
    return (
        _outcome(txn, "stock", "rejected")
        .join(_outcome(once, "stock_once", "rejected_once"), "key", "left")
        .join(resends, "key", "left")
        .fillna(0, ["stock_once", "rejected_once"])
        .select("key", "resends", "stock", "stock_once", "rejected", "rejected_once")
    )


def resend_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What resent records do to each item's stock and rejections."""
    return resend_impact_of(transactions(spark, tables_dir))


def snapshot_history_audit_of(txn: DataFrame, saves: DataFrame) -> DataFrame:
    """Replay each item from every saved stock to its next save.

    ``saves`` has ``item_id, committed_seq, quantity``, several rows per item.  An
    item's records between two saves form a segment that is judged from the earlier
    save's stock, so a busy item's history is judged in as many tasks as it has saves.
    Records up to an item's first save are not judged.
    """
    saves = saves.select("item_id", "committed_seq", "quantity").dropDuplicates(["item_id", "committed_seq"])
    offsets = saves.groupBy(F.col("item_id").alias("key")).agg(F.collect_list("committed_seq").alias("_saves"))
    rows = L.ledger_rows(L.with_extracted_time(txn)).join(offsets, "key")
    earlier = F.filter("_saves", lambda saved: saved < F.col("seq"))
    rows = rows.withColumn("segment", F.array_max(earlier)).filter("segment is not null")
    seeds = saves.select(
        F.col("item_id").alias("key"),
        F.col("committed_seq").alias("segment"),
        F.col("quantity").alias("stock"),
        F.lit(None).cast("timestamp").alias("event_time"),
    )
    judged = L.judged_only(L.judge(rows, seeds, carry=("segment",), segment="segment"))
    replayed = judged.groupBy(F.col("key").alias("item_id"), F.col("segment").alias("committed_seq")).agg(
        F.count(F.lit(1)).alias("judged"),
        F.count(F.when(F.col("state") == "REJECTED", 1)).alias("rejected"),
        F.max_by("stock_after", "seq").alias("_end"),
    )
    following = F.lead("quantity").over(Window.partitionBy("item_id").orderBy("committed_seq"))
    return (
        saves.withColumn("next_saved", following)
        .join(replayed, ["item_id", "committed_seq"], "left")
        .fillna(0, ["judged", "rejected"])
        .withColumn("end_stock", F.coalesce("_end", "quantity"))
        .select(
            "item_id", "committed_seq", F.col("quantity").alias("start_stock"), "judged", "rejected",
            "end_stock", "next_saved", (F.col("end_stock") - F.col("next_saved")).alias("drift"),
        )
    )


def snapshot_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the saved stocks and a replay of the log part."""
    return snapshot_history_audit_of(transactions(spark, tables_dir), inventory_snapshot_history(spark, tables_dir))


def late_stock_verdicts_of(txn: DataFrame) -> DataFrame:
    """Records whose verdict would differ had each item's records arrived in time order.

    The log is judged twice by the same rules, in order of arrival and of
    ``extracted_time``.  Only shipments can be refused, so only they are compared.
    """
    rows = cut(L.ledger_rows(L.with_extracted_time(L.fold_columns(txn))))

    def shipments(order: tuple[str, ...]) -> DataFrame:
        return L.judged_only(L.judge(rows, carry=(), order=order)).filter("request = 'SHIPPING'")

    in_order = shipments(("extracted_time", "seq")).select(
        "partition", "seq", F.col("state").alias("state_in_order"), F.col("stock_after").alias("stock_in_order"))
    return shipments(("seq",)).join(in_order, ["partition", "seq"]).filter("state != state_in_order").select(
        "key", "partition", "seq", "quantity", "extracted_time", "state", "stock_after", "state_in_order", "stock_in_order")


def late_stock_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments refused, or approved, only because other records came late."""
    return late_stock_verdicts_of(transactions(spark, tables_dir))


def restock_plan_of(txn: DataFrame, threshold: int = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Per item, the least opening stock that meets all demand outside fraud incidents.

    If nothing is refused, the stock after a shipment is the opening stock plus all
    changes so far, and must not be negative.  The lowest such sum thus gives the stock
    needed.  Sums are taken within runs of offsets first and then over an item's runs, so
    no task handles all records of a busy item.  ``needed`` and ``refused_qty`` are null
    beyond 64 bits.
    """
    ledger = cut(ledger_pass(txn, carry=()).ledger)
    incidents = incident_members(L.rejected_transactions(ledger), threshold).select("partition", "seq", F.lit(True).alias("fraud"))
    quantity = F.coalesce("quantity", F.lit(0)).cast("decimal(20,0)")
    shipping = F.col("request") == "SHIPPING"
    change = F.when(F.col("fraud"), 0).when(F.col("request") == "ADD", quantity).when(shipping, -quantity).otherwise(0)
    so_far = Window.partitionBy("key", "run").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        ledger.join(incidents, ["partition", "seq"], "left")
        .withColumn("run", F.floor(F.col("seq") / OFFSETS_PER_RUN))
        .withColumn("change", change.cast("decimal(20,0)"))
        .withColumn("sum", F.sum("change").over(so_far))
    )
    demand = F.col("fraud").isNull() & shipping
    refused = demand & (F.col("state") == "REJECTED")
    runs = rows.groupBy("key", "run").agg(
        F.sum("change").alias("total"), F.min(F.when(demand, F.col("sum"))).alias("lowest"),
        F.count(F.when(refused, 1)).alias("refused"), F.sum(F.when(refused, quantity)).alias("refused_qty"),
        F.max_by("stock_after", "seq").alias("stock"))
    earlier = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("total").over(earlier), F.lit(0))
    whole = lambda amount: F.coalesce(amount, F.lit(0)).try_cast("long")
    return runs.withColumn("lowest", before + F.col("lowest")).groupBy("key").agg(
        F.sum("refused").alias("refused"), whole(F.sum("refused_qty")).alias("refused_qty"),
        whole(F.greatest(-F.min("lowest"), F.lit(0))).alias("needed"), F.max_by("stock", "run").alias("final_stock"))


def restock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much opening stock would have met each item's real demand."""
    return restock_plan_of(transactions(spark, tables_dir))


def _slots(first: str, end: str, size_us: int):
    """The slots of ``size_us`` that the microseconds ``first`` to ``end`` (exclusive) touch."""
    slot = lambda us: F.floor(us / size_us)
    return F.explode(F.sequence(slot(F.col(first)), slot(F.col(end) - 1)))


def bursts_of(txn: DataFrame, threshold: int = A.DEFAULT_THRESHOLD, size_s: int = 20) -> DataFrame:
    """Runs of at least ``threshold`` rejections of an item within ``size_s`` seconds, and the alerts they raised.

    A span starts at any rejection, so no burst is missed for lying across a window's
    edge or for having come late.  Full spans that share a rejection are one burst.

    Rejections are counted per event time first.  Spans are then summed within blocks of
    time, to which the next block lends its first ``size_s`` seconds, and rows meet bursts
    and alerts by slots of ``size_s``: a busy item spreads over its blocks and slots.
    """
    size = size_s * 1_000_000
    block = 180 * size
    rejected = cut(L.rejected_transactions(ledger_pass(txn, carry=()).ledger).select("partition", "seq", "key", "event_time", "state"))
    times = cut(rejected.groupBy("key", F.unix_micros("event_time").alias("us")).agg(F.count(F.lit(1)).alias("n")))

    own, lent = F.floor(F.col("us") / block), F.floor((F.col("us") - size) / block)
    ahead = Window.partitionBy("item_id", "block").orderBy("us").rangeBetween(0, size - 1)
    spans = (
        times.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(own, lent))))
        .withColumnRenamed("key", "item_id").withColumn("peak", F.sum("n").over(ahead))
        .filter((F.col("own") == F.col("block")) & (F.col("peak") >= threshold))
        .select("item_id", F.col("us").alias("window_start"), (F.col("us") + size).alias("window_end"), "peak")
    )
    bursts = cut(with_episodes(spans).groupBy("item_id", "_episode").agg(
        F.min("window_start").alias("first"), F.max("window_end").alias("end"), F.max("peak").alias("peak")))
    slots = bursts.select(F.col("item_id").alias("key"), "first", "end", _slots("first", "end", size).alias("slot"))

    members = times.withColumn("slot", F.floor(F.col("us") / size)).join(slots, ["key", "slot"]).filter("us >= first and us < end")
    rows = members.groupBy("key", "first").agg(F.max("us").alias("last"), F.sum("n").alias("rejections"))

    # All rejections in an alert's window lie in one burst, so any of them tells which.
    specs = [W.WindowSpec("tumbling", size_s, size_s), W.WindowSpec("hopping", size_s, W.HOPPING.hop_s)]
    counts = W.final_window_counts(W.prepare_rejections(rejected, checkpoint=False), specs)
    alerts = A.threshold_filter(counts, threshold).select(
        "key", "window_kind", F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("stop"))
    raised = (
        alerts.withColumn("slot", _slots("start", "stop", size)).join(members.select("key", "slot", "first", "us"), ["key", "slot"])
        .filter("us >= start and us < stop").groupBy("key", "first", "window_kind", "start").agg(F.lit(1).alias("alert"))
        .groupBy("key", "first").agg(*[F.count(F.when(F.col("window_kind") == s.kind, 1)).alias(s.kind) for s in specs])
    )
    return (
        bursts.withColumnRenamed("item_id", "key").join(rows, ["key", "first"]).join(raised, ["key", "first"], "left")
        .fillna(0, ["tumbling", "hopping"])
        .select(F.col("key").alias("item_id"), F.timestamp_micros("first").alias("first_time"), F.timestamp_micros("last").alias("last_time"),
                "rejections", "peak", F.col("tumbling").alias("t_alerts"), F.col("hopping").alias("h_alerts"))
    )


def burst_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every true burst of rejections, with the tumbling and hopping alerts that caught it."""
    return bursts_of(transactions(spark, tables_dir))
