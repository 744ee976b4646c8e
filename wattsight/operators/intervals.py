"""Interval joins: does a timestamp fall inside one of its key's intervals?

Rather than joining every reading to every interval of its key (a theta join whose output
grows with readings x intervals), each interval is expanded to the aligned time slots it
covers and the result is joined on equality. The expansion is bounded by the interval
length over the slot width, never by the data volume, and the join is a plain hash or
broadcast join on ``(key, slot)``. Timestamps that are not on slots are compared with both ends
of the intervals that share their bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def covered_hours(intervals: DataFrame, key: str, start: str = "start_time",
                  end: str = "end_time") -> DataFrame:
    """Distinct ``(key, hour_ts)`` with ``start <= hour_ts <= end`` (both ends inclusive)."""
    first = F.date_trunc("hour", F.col(start))
    first = F.when(first < F.col(start), first + F.expr("INTERVAL 1 HOUR")).otherwise(first)
    last = F.date_trunc("hour", F.col(end))
    spans = (intervals.select(F.col(key), first.alias("_a"), last.alias("_b"))
             .filter(F.col("_a") <= F.col("_b")))
    hours = spans.select(key, F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    return hours.distinct()


def flag_intervals(df: DataFrame, intervals: DataFrame, key: str, ts: str,
                   flag: str, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Add boolean ``flag``: true if ``start <= df[ts] <= end`` for some interval of the key.

    ``df[ts]`` must be on whole hours (hourly series). The row count of ``df`` is kept.
    """
    hours = covered_hours(intervals, key, start, end).withColumnRenamed("hour_ts", ts) \
        .withColumn(flag, F.lit(True))
    return (df.join(hours, [key, ts], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _in_bins(intervals: DataFrame, start: str, end: str, bin_s: int) -> DataFrame:
    """Each interval once per bin of ``bin_s`` seconds that it touches, as column ``_bin``."""
    first, last = (F.floor(F.unix_seconds(c) / bin_s) for c in (start, end))
    return intervals.where(F.col(start) <= F.col(end)).withColumn("_bin", F.explode(F.sequence(first, last)))


def interval_pairs(df: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str, start: str, end: str,
                   bin_s: int = 86400) -> DataFrame:
    """Rows of ``df`` with every interval of their key that holds ``df[ts]``, both ends included.

    Intervals are dealt to bins, rows meet those of their own bin by an equi-join, and both ends are then
    compared exactly. Choose ``bin_s`` near the usual length of an interval. ``df`` and ``intervals`` share only the keys.
    """
    rows = df.withColumn("_bin", F.floor(F.unix_seconds(ts) / bin_s))
    pairs = rows.join(_in_bins(intervals, start, end, bin_s), [*keys, "_bin"])
    return pairs.where((F.col(start) <= F.col(ts)) & (F.col(ts) <= F.col(end))).drop("_bin")


def flag_in_intervals(df: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str, flag: str, start: str, end: str,
                      bin_s: int = 86400) -> DataFrame:
    """Add ``flag``: whether ``df[ts]``, any point in time, lies in an interval of its key, both ends included.

    The intervals of a key and bin arrive as one list, so no row is multiplied however many of them overlap.
    """
    lists = _in_bins(intervals, start, end, bin_s).groupBy(*keys, "_bin").agg(
        F.collect_set(F.struct(F.col(start).alias("a"), F.col(end).alias("b"))).alias("_spans"))
    holds = F.exists("_spans", lambda span: (span["a"] <= F.col(ts)) & (F.col(ts) <= span["b"]))
    return (df.withColumn("_bin", F.floor(F.unix_seconds(ts) / bin_s)).join(lists, [*keys, "_bin"], "left")
            .withColumn(flag, F.coalesce(holds, F.lit(False))).drop("_bin", "_spans"))
