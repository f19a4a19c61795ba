"""Event-time windows over rejected transactions, with per-record lateness.

A window is ``[start, start + size)`` with ``start - phase`` a multiple of the hop
from the Unix epoch; windows starting before the epoch are not made.  A tumbling
window is a hopping window whose hop equals its size.

Lateness and closing follow a per-partition stream time, the highest event time
among the rejected records of the partition so far (approved records move no
clock):

* a ``(row, window)`` pair counts only if ``window_end + grace > stream_time`` at
  that row; the test is per window, so a row may count in some hopping windows
  and miss others;
* a window is final once ``window_end + grace <= stream_time``; windows still
  open at the end of the input are only reported when asked to flush.

Assignment is arithmetic on epoch microseconds after two ``explode`` steps, so
any number of window settings expand in a single pass; counting is a partial-then-final hash aggregate keyed by
``(kind, key, window)``, so a hot item spreads over its many windows and each
window is pre-counted map-side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.clock import final_clock, running_max
from stockpulse.operators.ledger import rejected_transactions
from stockpulse.session import cut


@dataclass(frozen=True)
class WindowSpec:
    """Window size, hop and phase in seconds, plus grace for lateness."""

    kind: str
    size_s: int = 20
    hop_s: int = 20
    grace_s: int = 0
    phase_s: int = 0


TUMBLING = WindowSpec("tumbling", 20, 20, 0)
HOPPING = WindowSpec("hopping", 20, 2, 0)


def with_stream_time(rejected: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Add ``stream_time`` to rejected rows: inclusive running max of event time
    over the rejected rows of the same partition in seq order."""
    return running_max(rejected, "event_time", "stream_time", inclusive=True, seed=seed)


def closing_times(rejected: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """``(partition, final_stream_time)``: the stream time after the last row."""
    return final_clock(rejected, "event_time", "final_stream_time", seed=seed)


def _spec_struct(spec: WindowSpec):
    size = int(spec.size_s) * 1_000_000
    hop = int(spec.hop_s) * 1_000_000
    return F.struct(
        F.lit(spec.kind).alias("window_kind"),
        F.lit(size).alias("size_us"),
        F.lit(hop).alias("hop_us"),
        F.lit((int(spec.phase_s) % int(spec.hop_s)) * 1_000_000).alias("phase_us"),
        F.lit(int(spec.grace_s) * 1_000_000).alias("grace_us"),
        F.lit(-(-size // hop)).alias("windows"),
    )


def assign_windows(rows: DataFrame, specs, time_col: str = "event_time") -> DataFrame:
    """One row per ``(row, spec, window)`` whose window holds ``time_col``.

    Adds ``window_kind``, ``window_start``, ``window_end`` and ``grace_us``.  All
    specs expand in one pass: each row meets the constant list of specs, then
    the offsets ``0..ceil(size/hop)-1`` back from its latest window start, and
    plain arithmetic and a filter keep the windows that hold it and start at or
    after the epoch.  Only generators and arithmetic are involved, so the stage
    stays in generated code.
    """
    if isinstance(specs, WindowSpec):
        specs = [specs]
    d = rows.withColumn("_s", F.explode(F.array(*[_spec_struct(s) for s in specs])))
    d = d.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_s.windows") - 1)))
    t_us = F.unix_micros(F.col(time_col))
    rel = t_us - F.col("_s.phase_us")
    start = rel - F.pmod(rel, F.col("_s.hop_us")) + F.col("_s.phase_us") - F.col("_i") * F.col("_s.hop_us")
    d = d.withColumn("_start", start).filter(
        (F.col("_start") > t_us - F.col("_s.size_us")) & (F.col("_start") >= 0)
    )
    return (
        d.withColumn("window_kind", F.col("_s.window_kind"))
        .withColumn("window_start", F.timestamp_micros(F.col("_start")))
        .withColumn("window_end", F.timestamp_micros(F.col("_start") + F.col("_s.size_us")))
        .withColumn("grace_us", F.col("_s.grace_us"))
        .drop("_s", "_i", "_start")
    )


def is_on_time():
    """The pair counts: its window was still open when the row arrived."""
    return (F.unix_micros(F.col("window_end")) + F.col("grace_us")) > F.unix_micros(F.col("stream_time"))


def window_pairs(rejected_timed: DataFrame, specs) -> DataFrame:
    """All ``(rejected row, window)`` pairs with ``window_kind`` and ``on_time``."""
    cols = ["partition", "seq", "key", "event_time", "stream_time"]
    return assign_windows(rejected_timed.select(*cols), specs).withColumn("on_time", is_on_time())


def window_tallies(rejected_timed: DataFrame, specs: list[WindowSpec]) -> DataFrame:
    """Per rejected row and setting: how many windows hold it (``pairs``), and how many
    of them were closed when it arrived (``late``).

    Window starts are evenly spaced, so both are arithmetic; no row expands into windows.
    """
    d = rejected_timed.withColumn("_s", F.explode(F.array(*[_spec_struct(s) for s in specs])))
    hop, size = F.col("_s.hop_us"), F.col("_s.size_us")
    t = F.unix_micros("event_time")
    newest = t - F.pmod(t - F.col("_s.phase_us"), hop)

    def starting_after(bound):
        gap = newest - bound - 1
        return F.greatest((gap - F.pmod(gap, hop)) / hop + 1, F.lit(0)).cast("long")

    pairs = starting_after(F.greatest(t - size, F.lit(-1)))
    open_ones = starting_after(F.unix_micros("stream_time") - size - F.col("_s.grace_us"))
    return (
        d.withColumn("window_kind", F.col("_s.window_kind"))
        .withColumn("pairs", pairs)
        .withColumn("late", F.col("pairs") - F.least("pairs", open_ones))
        .drop("_s")
        .filter("pairs > 0")
    )


def _step_down(time: str, step_us: int):
    us = F.unix_micros(F.col(time))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us))).alias(time)


def window_counts(rejected_timed: DataFrame, specs: list[WindowSpec]) -> DataFrame:
    """On-time rejections per ``(window_kind, partition, key, window)``.

    Every window bound, with its grace, is a multiple of the settings' greatest
    common divisor.  Rows whose event time and stream time fall into the same steps
    of that length thus share all their windows and lateness, and are counted
    together before they expand into windows.
    """
    step = math.gcd(*[int(v) for s in specs for v in (s.size_s, s.hop_s, s.grace_s, s.phase_s)]) * 1_000_000
    alike = rejected_timed.select("partition", "key", _step_down("event_time", step), _step_down("stream_time", step))
    alike = alike.groupBy(*alike.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return assign_windows(alike, specs).filter(is_on_time()).groupBy(
        "window_kind", "grace_us", "partition", "key", "window_start", "window_end"
    ).agg(F.sum("_rows").alias("rejected_count"))


def close_windows(counts: DataFrame, closing: DataFrame, flush: bool = False) -> DataFrame:
    """Mark counts closed against their partition's final stream time.

    Without ``flush`` only closed windows are returned.  ``closing`` has one row
    per partition, so the join is planned as a broadcast once its real size is
    known (adaptive execution) and as a shuffle join otherwise.
    """
    closed = (F.unix_micros(F.col("window_end")) + F.col("grace_us")) <= F.unix_micros(
        F.col("final_stream_time")
    )
    d = counts.join(closing, "partition", "left").withColumn("closed", F.coalesce(closed, F.lit(False)))
    if not flush:
        d = d.filter("closed")
    return d.drop("final_stream_time", "grace_us")


@dataclass
class WindowedRejections:
    """Every stage of the windowing of one ledger, for reuse by reports."""

    rejected: DataFrame  # rejected rows with stream_time
    closing: DataFrame  # (partition, final_stream_time)


def prepare_rejections(ledger: DataFrame, stream_seed: DataFrame | None = None,
                       checkpoint: bool = True) -> WindowedRejections:
    """Rejected rows with their stream time, and each partition's closing time.

    The rejected rows (four columns) are checkpointed first: both clocks and
    the per-bucket summary read them, and the ledger fold behind them must
    run only once.  Pass ``checkpoint=False`` when ``ledger`` is already a
    written table or persisted.
    """
    rejected = rejected_transactions(ledger).select("partition", "seq", "key", "event_time")
    if checkpoint:
        rejected = cut(rejected)
    return WindowedRejections(
        rejected=with_stream_time(rejected, stream_seed),
        closing=closing_times(rejected, stream_seed),
    )


def final_window_counts(w: WindowedRejections, specs, flush: bool = False) -> DataFrame:
    """Counts of on-time pairs per window; only closed windows unless ``flush``."""
    return close_windows(window_counts(w.rejected, specs), w.closing, flush)


def plain_window_counts(rejected: DataFrame, size_s: int = 20, hop_s: int = 20) -> DataFrame:
    """Rejections per key and window with no lateness or closing rule."""
    spec = WindowSpec("plain", size_s, hop_s)
    return (
        assign_windows(rejected.select("key", "event_time"), spec)
        .groupBy("key", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )


def watermarked_counts(rejected: DataFrame, spec: WindowSpec) -> DataFrame:
    """Rejections per key and window of a stream, closed by Spark's watermark.

    Cheaper than exact lateness: counts are merged before they move, and no step handles a
    whole log partition.  On input in time order the closed windows and their counts are
    the same.  Otherwise they may differ: the watermark follows the highest time of all
    partitions, moves only between micro-batches and in milliseconds, so a late row may
    still count, and one of a partition that lags behind may not.
    """
    seconds = [f"{s} seconds" for s in (spec.size_s, spec.hop_s, spec.phase_s % spec.hop_s)]
    counts = (
        rejected.withWatermark("event_time", f"{spec.grace_s} seconds")
        .groupBy("key", F.window("event_time", *seconds)).agg(F.count(F.lit(1)).alias("rejected_count"))
    )
    return counts.filter(F.col("window.start") >= F.timestamp_micros(F.lit(0))).select(
        F.lit(spec.kind).alias("window_kind"), "key", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "rejected_count",
    )
