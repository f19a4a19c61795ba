"""Alert jobs and window stages over the typed transaction log.

Every public function takes ``(spark, tables_dir)`` and reads ``txn_events``
from that folder; jobs that write outputs place them in a fresh folder under
the session's work root unless ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import alerts as A
from stockpulse.operators import windows as W
from stockpulse.operators.ledger import rejected_transactions
from stockpulse.plans.detection import (
    Send,
    alert_columns,
    alerts_for,
    ledger_pass,
    run_alert_job,
    window_counts_for,
)
from stockpulse.session import new_work_dir
from stockpulse.sources.sinks import batch_path, run_id, write_batch
from stockpulse.sources.tables import transactions

BOTH = [W.TUMBLING, W.HOPPING]


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts and event times only: windows need no transaction payload."""
    return ledger_pass(transactions(spark, tables_dir), carry=()).ledger


def tumbling_fraud_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          size_s: int = 20, grace_s: int = 0,
                          threshold: int = A.DEFAULT_THRESHOLD, send: Send | None = None) -> DataFrame:
    """Judge the log, write updates, rejections and alerts; closed tumbling alerts.

    ``send(topic, records)`` also receives each output as wire records, for example
    :func:`stockpulse.sources.logs.kafka_sender`.
    """
    out_dir = out_dir or new_work_dir(spark, "tumbling_fraud_alerts")
    spec = W.WindowSpec("tumbling", size_s, size_s, grace_s)
    batch_id = run_id(spark, tables_dir, ("txn_events",), spec, threshold)
    return alert_columns(run_alert_job(transactions(spark, tables_dir), out_dir, [spec], threshold, batch_id=batch_id, send=send))


def hopping_fraud_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         size_s: int = 20, hop_s: int = 2, grace_s: int = 0,
                         threshold: int = A.DEFAULT_THRESHOLD, send: Send | None = None) -> DataFrame:
    """As the tumbling job with windows of ``size_s`` advancing every ``hop_s``."""
    out_dir = out_dir or new_work_dir(spark, "hopping_fraud_alerts")
    spec = W.WindowSpec("hopping", size_s, hop_s, grace_s)
    batch_id = run_id(spark, tables_dir, ("txn_events",), spec, threshold)
    return alert_columns(run_alert_job(transactions(spark, tables_dir), out_dir, [spec], threshold, batch_id=batch_id, send=send))


def _rejections(spark: SparkSession, tables_dir: str) -> W.WindowedRejections:
    return W.prepare_rejections(_ledger(spark, tables_dir))


def _window_rows(spark: SparkSession, tables_dir: str, spec: W.WindowSpec) -> DataFrame:
    rejected = rejected_transactions(_ledger(spark, tables_dir)).select("partition", "seq", "key", "event_time")
    return W.assign_windows(rejected, spec).select(
        "partition", "seq", "key", "event_time", "window_start", "window_end"
    )


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected row with its one 20 s tumbling window."""
    return _window_rows(spark, tables_dir, W.TUMBLING)


def hopping_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected row with every 20 s window advancing by 2 s that holds it."""
    return _window_rows(spark, tables_dir, W.HOPPING)


def _all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_pairs(_rejections(spark, tables_dir).rejected, BOTH)


def late_data_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (rejected row, window) pairs that arrived while their window was open."""
    return _all_pairs(spark, tables_dir).filter("on_time").select(
        "window_kind", "partition", "seq", "key", "event_time", "stream_time",
        "window_start", "window_end",
    )


def late_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window kind and partition: rejected rows, late pairs, late and lost rows."""
    per_row = W.window_tallies(_rejections(spark, tables_dir).rejected, BOTH)
    return per_row.groupBy("window_kind", "partition").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.sum("late").cast("long").alias("late_pairs"),
        F.count(F.when(F.col("late") > 0, 1)).alias("late_rows"),
        F.count(F.when(F.col("late") == F.col("pairs"), 1)).alias("lost_rows"),
    )


def final_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-window rejection counts of both kinds."""
    return window_counts_for(_ledger(spark, tables_dir), BOTH).select(
        "window_kind", "key", "window_start", "window_end", "rejected_count"
    )


def unwindow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed counts without window bounds, equal rows kept."""
    return A.unwindow_counts(final_window_counts(spark, tables_dir))


def threshold_filter(spark: SparkSession, tables_dir: str,
                     threshold: int = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Closed counts of at least ``threshold`` rejections."""
    return A.threshold_filter(final_window_counts(spark, tables_dir), threshold)


def format_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of both kinds, with ``window_kind``."""
    return alerts_for(_ledger(spark, tables_dir), BOTH)


def alert_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """An audit line per alert, written with the number of alerts of each window kind.

    Spark counts while it writes the lines, so ``audit-totals`` costs no pass of its own;
    :func:`alert_totals` has more figures.  A rerun writes both again.
    """
    out_dir = out_dir or new_work_dir(spark, "alert_audit")
    batch_id = run_id(spark, tables_dir, ("txn_events",), "alert_audit")
    totals = Observation("alerts by window kind")
    lines = A.alert_audit(format_alerts(spark, tables_dir)).observe(
        totals, *[F.count_if(F.col("window_kind") == s.kind).alias(s.kind) for s in BOTH])
    path = batch_path(out_dir, "alert-audit", batch_id)
    lines.write.mode("overwrite").parquet(path)
    found = spark.createDataFrame(list(totals.get.items()), "window_kind string, alerts long")
    found.coalesce(1).write.mode("overwrite").parquet(batch_path(out_dir, "audit-totals", batch_id))
    return spark.read.schema(lines.schema).parquet(path)


def alert_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts, items and peak of each window kind, written as a table for operators.

    Both kinds have a row, also without alerts.
    """
    out_dir = out_dir or new_work_dir(spark, "alert_totals")
    found = format_alerts(spark, tables_dir).groupBy("window_kind").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("item_id").alias("items"),
        F.max("rejected_count").alias("peak"),
        F.min("window_start").alias("first_start"),
        F.max("window_end").alias("last_end"),
    )
    kinds = spark.createDataFrame([(s.kind,) for s in BOTH], "window_kind string")
    totals = kinds.join(found, "window_kind", "left").fillna(0, ["alerts", "items"])
    return write_batch(totals, out_dir, "alert-totals", run_id(spark, tables_dir, ("txn_events",), BOTH))


def flushed_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of both kinds including windows still open at the end, with ``closed``."""
    return alerts_for(_ledger(spark, tables_dir), BOTH, flush=True).select(
        "window_kind", "item_id", "window_start", "window_end", "rejected_count", "closed", "message"
    )


def window_comparison_of(ledger: DataFrame, threshold: int = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Per key with a rejection: totals, alerts, peaks, first alert, who caught it."""
    w = W.prepare_rejections(ledger)
    closed = W.final_window_counts(w, BOTH)
    per_kind = closed.groupBy("key").agg(
        *[
            F.count(F.when((F.col("window_kind") == k) & (F.col("rejected_count") >= threshold), 1)).alias(
                f"{p}_alerts"
            )
            for k, p in (("tumbling", "t"), ("hopping", "h"))
        ],
        *[
            F.max(F.when(F.col("window_kind") == k, F.col("rejected_count"))).alias(f"{p}_peak")
            for k, p in (("tumbling", "t"), ("hopping", "h"))
        ],
        *[
            F.min(
                F.when((F.col("window_kind") == k) & (F.col("rejected_count") >= threshold), F.col("window_end"))
            ).alias(f"{p}_first_end")
            for k, p in (("tumbling", "t"), ("hopping", "h"))
        ],
    )
    rejections = w.rejected.groupBy("key").agg(F.count(F.lit(1)).alias("rejections"))
    d = rejections.join(per_kind, "key", "left")
    t = F.coalesce(F.col("t_alerts"), F.lit(0))
    h = F.coalesce(F.col("h_alerts"), F.lit(0))
    return d.select(
        "key",
        "rejections",
        t.alias("t_alerts"),
        h.alias("h_alerts"),
        "t_peak",
        "h_peak",
        "t_first_end",
        "h_first_end",
        F.when((t > 0) & (h > 0), "both")
        .when(t > 0, "tumbling_only")
        .when(h > 0, "hopping_only")
        .otherwise("neither")
        .alias("caught_by"),
    )


def window_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger pass, both window kinds compared per key."""
    return window_comparison_of(_ledger(spark, tables_dir))


def with_episodes(alerts: DataFrame) -> DataFrame:
    """Number each item's runs of overlapping alerts in column ``_episode``.

    Classic gaps-and-islands: an alert starts a new episode when its start is
    not before the largest end seen so far for the item.  The window functions
    are partitioned by item, and only alert rows (already reduced by the
    threshold) reach them.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("item_id").orderBy("window_start")
    prev_end = F.max("window_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    d = alerts.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("window_start") >= prev_end), 1).otherwise(0)
    )
    return d.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def alert_episodes_of(alerts: DataFrame) -> DataFrame:
    """Merge each item's overlapping alerts into episodes."""
    return with_episodes(alerts).groupBy("item_id", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("alerts"),
        F.max("rejected_count").alias("peak"),
    ).drop("_episode")


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hopping alerts merged into non-overlapping incidents per item."""
    alerts = alerts_for(_ledger(spark, tables_dir), [W.HOPPING])
    return alert_episodes_of(alerts)


def window_phase_sweep(spark: SparkSession, tables_dir: str, size_s: int = 20,
                       threshold: int = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Tumbling alerts per item for every 1 s phase shift of the windows.

    One ledger pass feeds all phases: each rejected row expands into its window
    under every phase in one generator pass, and one aggregation counts them.
    """
    w = _rejections(spark, tables_dir)
    specs = [W.WindowSpec(str(p), size_s, size_s, 0, p) for p in range(size_s)]
    counts = A.threshold_filter(W.final_window_counts(w, specs), threshold)
    return counts.groupBy("window_kind", "key").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("rejected_count").alias("peak")
    ).select(
        F.col("window_kind").cast("int").alias("phase_s"), F.col("key").alias("item_id"), "alerts", "peak"
    )


SWEEP_SETTINGS = [
    # (size_s, hop_s, grace_s, threshold)
    (20, 20, 0, 10),
    (20, 2, 0, 10),
    (20, 1, 0, 10),
    (20, 20, 2, 10),
    (60, 10, 0, 20),
    (10, 10, 0, 5),
]


def alert_parameter_sweep(spark: SparkSession, tables_dir: str,
                          settings: list[tuple[int, int, int, int]] | None = None) -> DataFrame:
    """Alerts and alerting items under several size, hop, grace and threshold settings.

    All settings share one ledger pass and one window expansion; each setting is
    a ``window_kind`` of its own, and its threshold applies to its own counts.
    """
    settings = settings or SWEEP_SETTINGS
    w = _rejections(spark, tables_dir)
    specs = [W.WindowSpec(str(i), s, h, g) for i, (s, h, g, _) in enumerate(settings)]
    counts = W.final_window_counts(w, specs)
    params = spark.createDataFrame(
        [(str(i), s, h, g, t) for i, (s, h, g, t) in enumerate(settings)],
        "window_kind string, size_s int, hop_s int, grace_s int, threshold long",
    )
    passing = counts.join(F.broadcast(params), "window_kind").filter(
        F.col("rejected_count") >= F.col("threshold")
    )
    per_setting = passing.groupBy("window_kind").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("key").alias("items")
    )
    return params.join(per_setting, "window_kind", "left").select(
        "size_s", "hop_s", "grace_s", "threshold",
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
        F.coalesce("items", F.lit(0)).alias("items"),
    )
