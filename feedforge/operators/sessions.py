"""Inactivity-gap sessionization that stays balanced under key skew.

A plain ``lag`` window partitioned by user puts all of a heavy user's
events into one task; a cookie shared by many devices can hold a tenth
of all hits. Here each user's timeline is cut into fixed time buckets:

1. within a ``(user, bucket)`` window, an event starts a session when
   the gap to the previous event of the bucket exceeds ``gap``;
2. a per-bucket summary (first and last time, number of interior
   starts) is small: at most one row per user and bucket;
3. on the summary, a window per user decides whether each bucket's first
   event starts a session (gap to the previous non-empty bucket) and the
   running number of sessions before the bucket;
4. joining the summary back on ``(user, bucket)`` (co-partitioned with
   step 1) gives every event its session index.

No task holds more than one user's bucket of events, and the summary
window holds one row per bucket. The result does not depend on the
bucket size; small buckets bound the largest window (a key holding a
tenth of a month of hits spreads over about 4,300 ten-minute buckets)
at the price of more summary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sessionize(
    df: DataFrame,
    key: str,
    time: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Add ``session_index`` (1-based per key, in time order) to each row.

    Consecutive events of a key belong to one session while their times
    differ by at most ``gap_seconds``; equal times never split a session.
    Rows with a null key or time are dropped."""
    gap = gap_seconds * 1_000_000
    us = F.unix_micros(F.col(time))
    ev = df.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_us", us).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000))
    )
    w_in = Window.partitionBy(key, "_bucket").orderBy("_us")
    prev = F.lag("_us").over(w_in)
    ev = ev.withColumn("_interior_start", F.when(prev.isNull(), F.lit(0)).when(F.col("_us") - prev > gap, 1).otherwise(0))
    summary = ev.groupBy(key, "_bucket").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_interior_start").alias("_interior")
    )
    w_key = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(w_key)
    summary = summary.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0)
    ).withColumn("_starts", F.col("_interior") + F.col("_first_start"))
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum("_starts").over(w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(key, "_bucket", "_first_start", "_before")
    joined = ev.join(summary, [key, "_bucket"])
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_row = F.row_number().over(w_in) == 1
    start = F.when(first_row, F.col("_first_start")).otherwise(F.col("_interior_start"))
    return joined.withColumn("_start", start).withColumn(
        "session_index", (F.col("_before") + F.sum("_start").over(w_run)).cast("bigint")
    ).drop("_us", "_bucket", "_interior_start", "_first_start", "_before", "_start")


def previous_in_key(
    df: DataFrame,
    key: str,
    time: str,
    order: list[str],
    value: str,
    out: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key, rows
    ordered by ``time`` then ``order`` (null for a key's first row).

    Like :func:`sessionize`, it orders rows only within ``(key, time
    bucket)`` windows; the last row of each bucket, from a one-row-per-
    bucket summary, feeds the first row of the next non-empty bucket, so a
    key holding many rows is spread over its buckets."""
    cols = [time, *order]
    ev = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_seconds * 1_000_000)))
    w_in = Window.partitionBy(key, "_bucket").orderBy(*cols)
    summary = ev.groupBy(key, "_bucket").agg(F.max(F.struct(*cols, F.col(value).alias("_v"))).alias("_last"))
    w_key = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", F.lag("_last").over(w_key)["_v"].alias("_carry"))
    joined = ev.join(summary, [key, "_bucket"])
    prev = F.when(F.row_number().over(w_in) == 1, F.col("_carry")).otherwise(F.lag(value).over(w_in))
    return joined.withColumn(out, prev).drop("_bucket", "_carry")


def running_max(df: DataFrame, keys: list[str], at: str, values: dict[str, tuple[Column, bool]], width: int) -> DataFrame:
    """For each name in ``values``, add the greatest value among the rows of the same ``keys`` whose whole number ``at`` is not
    greater than the row's own, or, where the flag is set, is less. With a value that begins with its
    time this is an as-of join: the latest touch before a purchase. With negated times it looks ahead.

    As in :func:`sessionize`, rows are only ordered within spans of ``width``; what earlier spans hold
    comes from a summary with a row for each, so that one busy key spreads over many tasks.
    ``df`` is read twice. Keys may not be null."""
    ev = df.select("*", F.floor(F.col(at) / width).alias("_bucket"), *[v.alias(f"_v_{n}") for n, (v, _) in values.items()])
    summary = ev.groupBy(*keys, "_bucket").agg(*[F.max(f"_v_{n}").alias(f"_m_{n}") for n in values])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bucket", *[F.max(f"_m_{n}").over(earlier).alias(f"_c_{n}") for n in values])
    within = Window.partitionBy(*keys, "_bucket").orderBy(at)
    upto = lambda before: within.rangeBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    found = [F.greatest(f"_c_{n}", F.max(f"_v_{n}").over(upto(before))).alias(n) for n, (_, before) in values.items()]
    return ev.join(summary, [*keys, "_bucket"]).select(*df.columns, *found)
