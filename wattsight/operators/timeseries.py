"""Time-series operators on long-format series (entity, timestamp, measures).

Time-based frames order by epoch seconds so that a frame such as ``[t - 168 h, t]`` means
the same thing whether or not the series has gaps. All frames of one job share the same
``partitionBy(entity).orderBy(ts)`` spec, so Spark sorts each entity's series once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.functions.times import epoch_seconds
from wattsight.sources.sinks import materialize

HOUR = 3600


def time_frame(key: str | Sequence[str], ts: str, start_s: int, end_s: int):
    """Window over the same key's rows with ``ts`` in ``[t + start_s, t + end_s]``."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(epoch_seconds(ts)).rangeBetween(start_s, end_s)


def value_at_offset(col: str, key: str, ts: str, offset_s: int) -> Column:
    """The key's value exactly ``offset_s`` seconds earlier, NULL if that slot is absent."""
    return F.first(col).over(time_frame(key, ts, -offset_s, -offset_s))


def masked_mean(value: Column, exclude: Column, frame) -> Column:
    """Mean of ``value`` over the frame's rows where ``exclude`` is false; NULL if none."""
    return F.avg(F.when(~exclude, value)).over(frame)


def rolling_zscore(value: Column, frame) -> Column:
    """``(x - mean) / stddev`` over the frame, 0 unless the sample stddev is > 0."""
    mean = F.avg(value).over(frame)
    sd = F.stddev_samp(value).over(frame)
    return F.when(sd > 0, (value - mean) / sd).otherwise(F.lit(0.0))


def exp_smooth(df: DataFrame, key: str, ts: str, col: str, alpha: float = 0.3,
               out: str = "smoothed_mw") -> DataFrame:
    """Exponential smoothing per key in time order: ``s0 = x0``, ``s = a x + (1 - a) s_prev``.

    The recurrence is sequential within a key, so each key's series is handed to one
    pandas call (``applyInPandas``); keys are spread over tasks by Spark's shuffle. A key's
    series is one row per hour, so its size is bounded by the span, not by the raw data.
    """
    fields = df.select(key, ts, col).schema

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts, kind="mergesort")
        pdf[out] = pdf[col].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pdf

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in fields] + [f"{out} double"])
    return df.select(key, ts, col).groupBy(key).applyInPandas(smooth, schema)


def exp_smooth_spread(df: DataFrame, key: str, ts: str, col: str, alpha: float = 0.3, out: str = "smoothed") -> DataFrame:
    """The smoothing of ``exp_smooth`` for series too long for one task.

    Rows are sorted in ranges of key and time, so a series may span many tasks. Smoothing is affine in the value that comes
    in from the left: each task smooths its part as if that were 0 and counts the rows, the parts of a series are
    chained in order, and what comes in is then added with the weight that is left of it. ``df[col]`` has no NULLs.
    """
    kept = df.select(key, ts, F.col(col).cast("double").alias(col))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema) + ", _part int, _own double, _row long"

    def smooth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last, own, row = TaskContext.get().partitionId(), None, 0.0, 0
        for batch in batches:
            for name, series in batch.groupby(key, sort=False, dropna=False):
                if name != last:
                    last, own, row = name, 0.0, 0
                smoothed = pd.concat([pd.Series([own]), series[col]]).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
                yield series.assign(_part=part, _own=smoothed, _row=range(row + 1, row + len(series) + 1))
                own, row = smoothed[-1], row + len(series)

    rows = materialize(kept.repartitionByRange(key, ts).sortWithinPartitions(key, ts).mapInPandas(smooth, schema), "smoothed_parts")
    left = F.pow(F.lit(1 - alpha), F.col("_row"))
    parts = rows.groupBy(key, "_part").agg(F.max_by(F.struct(F.col("_own").alias("own"), left.alias("left")), "_row").alias("end"), F.min_by(col, "_row").alias("first"))
    chain = parts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_part", "end", "first"))).alias("parts"))
    # A series starts as if its first value had come in.
    start = F.array(F.col("parts")[0]["first"])
    carried = F.aggregate("parts", start, lambda seen, p: F.concat(seen, F.array(p["end"]["own"] + p["end"]["left"] * F.element_at(seen, -1))))
    carried = chain.select(key, F.explode(F.arrays_zip(F.col("parts._part").alias("_part"), carried.alias("come"))).alias("c")).select(key, "c.*").where("_part IS NOT NULL")
    return rows.join(carried, [key, "_part"]).select(key, ts, col, (F.col("_own") + left * F.col("come")).alias(out))


def with_short_gaps_filled(df: DataFrame, keys: Sequence[str], ts: str, col: str, step_s: int, max_gap_s: int) -> DataFrame:
    """Add the missing slots of short gaps, on the line over time between the values around them.

    ``df`` has one row per key and slot that holds a value; slots lie ``step_s`` seconds apart. A gap of fewer than ``max_gap_s``
    seconds of missing slots is filled and marked ``estimated``; longer gaps and open ends stay as they are. Only the
    slots to add are generated, whatever the length of the series.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    at, after = F.unix_seconds(ts), F.unix_seconds(F.lead(ts).over(w))
    span = df.select(*keys, ts, col, at.alias("_at"), after.alias("_after"), F.lead(col).over(w).alias("_next"))
    short = (F.col("_after") - F.col("_at") > step_s) & (F.col("_after") - F.col("_at") - step_s < max_gap_s)
    missing = span.where(short).withColumn("_slot", F.explode(F.sequence(F.col("_at") + step_s, F.col("_after") - step_s, F.lit(step_s).cast("long"))))
    share = (F.col("_slot") - F.col("_at")) / (F.col("_after") - F.col("_at"))
    filled = missing.select(*keys, F.timestamp_seconds("_slot").alias(ts), (F.col(col) + (F.col("_next") - F.col(col)) * share).alias(col), F.lit(True).alias("estimated"))
    return df.select(*keys, ts, col, F.lit(False).alias("estimated")).unionByName(filled)


def regular_series(df: DataFrame, key: str, ts: str, step_s: int) -> DataFrame:
    """Every slot of ``step_s`` seconds from each key's first to its last slot."""
    slot = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / step_s) * step_s)
    bounds = df.groupBy(key).agg(F.min(slot).alias("_a"), F.max(slot).alias("_b"))
    return bounds.select(key, F.explode(F.sequence("_a", "_b", F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_s)))).alias("slot_ts"))
