"""Partition clocks: running maxima of a time along a log partition.

A log partition is one ordered sequence of records (``seq`` ascending).  Two
clocks run along it:

* partition time - the highest payload time seen so far over all keys, used
  when a record has no time of its own;
* stream time - the highest event time among the rejected records so far,
  which decides when a window is late or closed.

A plain ``Window.partitionBy("partition").orderBy("seq")`` would sort a whole
log partition in one task.  Instead the prefix maximum is computed in two
levels: ``seq`` is cut into fixed-width buckets, each bucket's maximum is
aggregated (map-side partial aggregation, a small table), the prefix over the
bucket table runs per partition, and each bucket finishes its own running
maximum in parallel.  Rows per task are bounded by the bucket width, and the
bucket table holds one row per ``(partition, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a seq bucket.  Offsets are unique within a partition, so a bucket
# holds at most this many distinct records.
DEFAULT_BUCKET_WIDTH = 1 << 20


def seq_bucket(seq: Column, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    return F.floor(seq / F.lit(width)).cast("long")


def running_max(
    df: DataFrame,
    value: str,
    out: str,
    *,
    inclusive: bool,
    part: str = "partition",
    order: str = "seq",
    seed: DataFrame | None = None,
    width: int = DEFAULT_BUCKET_WIDTH,
    mark_repeats: str | None = None,
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows of the same ``part``.

    ``inclusive`` also counts the row itself.  ``seed`` is an optional
    ``(part, seed_value)`` frame giving a starting value per partition (the
    clock carried over from an earlier run).  ``mark_repeats`` names a boolean
    column set on every row after the first with the same ``(part, order)``;
    ``tiebreak`` columns order such rows (ascending, nulls first), so the row
    kept is the same on every run even if repeats were not identical.
    """
    bucket = "_clock_bucket"
    d = df.withColumn(bucket, seq_bucket(F.col(order), width))
    w = Window.partitionBy(part, bucket).orderBy(order, *tiebreak)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_clock_within", F.max(value).over(frame))
    if mark_repeats:
        d = d.withColumn(mark_repeats, F.coalesce(F.lag(order).over(w) == F.col(order), F.lit(False)))

    per_bucket = d.groupBy(part, bucket).agg(F.max(value).alias("_clock_bmax"))
    wb = Window.partitionBy(part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(part, bucket, F.max("_clock_bmax").over(wb).alias("_clock_before"))
    if seed is not None:
        seed_value = [c for c in seed.columns if c != part][0]
        before = before.join(seed.select(part, F.col(seed_value).alias("_clock_seed")), part, "left")
        before = before.select(
            part, bucket, F.greatest("_clock_before", "_clock_seed").alias("_clock_before")
        )
    d = d.join(before, [part, bucket], "left")
    return d.withColumn(out, F.greatest("_clock_within", "_clock_before")).drop(
        bucket, "_clock_within", "_clock_before"
    )


def final_clock(df: DataFrame, value: str, out: str, part: str = "partition",
                seed: DataFrame | None = None) -> DataFrame:
    """One row per ``part``: the clock after the last row (``max(value)``)."""
    agg = df.groupBy(part).agg(F.max(value).alias(out))
    if seed is None:
        return agg
    seed_value = [c for c in seed.columns if c != part][0]
    s = seed.select(part, F.col(seed_value).alias("_seed"))
    return (
        agg.join(s, part, "full")
        .select(part, F.greatest(out, "_seed").alias(out))
    )
