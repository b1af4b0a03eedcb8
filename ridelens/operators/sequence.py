"""Ordered-sequence operators that stay spread out when one key is huge.

A window partitioned by taxi or driver alone sends all of one key's rows to
one task; a placeholder taxi holding a third of all rides would then be
sorted by a single task.  These operators work on *distinct* time points
and split every key's timeline into fixed buckets (an hour by default):

* inside a bucket a window does the work; a bucket of distinct one-second
  points holds at most ``bucket_seconds`` rows, however hot the key;
* across buckets a second window runs over one summary row per non-empty
  bucket, so a key contributes at most one row per bucket of its timeline.

Both windows are bounded by the length of the timeline, never by the number
of rows, and the results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.time import epoch_seconds, seconds_between

DEFAULT_BUCKET_SECONDS = 3600


def _with_bucket(points: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    return points.withColumn("_bucket", F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)))


def neighbour_times(points: DataFrame, keys, ts: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    next_name: str = "next_ts", prev_name: str = "prev_ts") -> DataFrame:
    """For each distinct (keys, ts): the next later and the previous earlier ts of the same keys."""
    keys = list(keys)
    pts = _with_bucket(points.select(*keys, ts).distinct(), ts, bucket_seconds)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    pts = (pts.withColumn("_next_in", F.lead(ts).over(inside))
              .withColumn("_prev_in", F.lag(ts).over(inside)))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = (pts.groupBy(*keys, "_bucket").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
               .withColumn("_next_first", F.lead("_first").over(across))
               .withColumn("_prev_last", F.lag("_last").over(across))
               .select(*keys, "_bucket", "_next_first", "_prev_last"))
    return (pts.join(buckets, [*keys, "_bucket"])
            .select(*keys, ts, F.coalesce("_next_in", "_next_first").alias(next_name),
                    F.coalesce("_prev_in", "_prev_last").alias(prev_name)))


def running_max(points: DataFrame, keys, ts: str, value: str, name: str,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each distinct (keys, ts) row of ``points``: the max of ``value`` over rows with ts' <= ts.

    ``points`` must hold one row per (keys, ts).  Nulls in ``value`` are
    skipped.  Max is associative, so the in-bucket running max combines with
    the max carried over from all earlier buckets.
    """
    keys = list(keys)
    pts = _with_bucket(points, ts, bucket_seconds)
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(ts)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = pts.withColumn("_run_in", F.max(value).over(inside))
    across = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (pts.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
               .withColumn("_carry", F.max("_bucket_max").over(across))
               .select(*keys, "_bucket", "_carry"))
    return (pts.join(buckets, [*keys, "_bucket"])
            .withColumn(name, F.greatest("_run_in", "_carry"))
            .drop("_bucket", "_run_in", "_carry"))


def sessions(points: DataFrame, keys, ts: str, gap_seconds: int, name: str = "session_start",
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Assign each distinct (keys, ts) to a session: a new one starts after a gap above ``gap_seconds``.

    Returns keys, ts and the session's first ts under ``name``.
    """
    keys = list(keys)
    gaps = neighbour_times(points, keys, ts, bucket_seconds)
    starts = gaps.withColumn(
        "_start_ts",
        F.when(F.col("prev_ts").isNull()
               | (seconds_between("prev_ts", ts) > gap_seconds), F.col(ts)))
    return running_max(starts.select(*keys, ts, "_start_ts"), keys, ts, "_start_ts", name,
                       bucket_seconds).select(*keys, ts, name)
