"""From closed window counts to potential-fraud alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.alerts import AUDITS, MESSAGES, by_kind

DEFAULT_THRESHOLD = 10


def unwindow_counts(counts: DataFrame) -> DataFrame:
    """Drop the window bounds; rows that become equal all stay (no distinct)."""
    return counts.select("window_kind", "key", "rejected_count")


def threshold_filter(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Keep window counts of at least ``threshold`` rejections."""
    return counts.filter(F.col("rejected_count") >= F.lit(threshold))


def format_alerts(passing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert per passing window: item id, bounds, count and message.

    ``keep`` names extra columns of ``passing`` to carry along (e.g. ``closed``).
    """
    return passing.select(
        "window_kind",
        F.col("key").alias("item_id"),
        "window_start",
        "window_end",
        "rejected_count",
        by_kind(F.col("window_kind"), MESSAGES, F.col("key"), F.col("rejected_count")).alias("message"),
        *keep,
    )


def alert_audit(alerts: DataFrame) -> DataFrame:
    """Audit line per alert; the alerts themselves pass through unchanged."""
    return alerts.select(
        "window_kind",
        "item_id",
        "window_start",
        "rejected_count",
        by_kind(F.col("window_kind"), AUDITS, F.col("item_id"), F.col("rejected_count")).alias("line"),
    )
