"""Data-quality operators: repeated rows, invalid values, profiles and stage reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error codes that meters write in place of a reading.
SENTINELS = (-999.0, -888.0, -777.0)


def valid_reading(col: Column | str, lo: float = 0.0, hi: float | None = 10.0) -> Column:
    """Not NULL, not NaN, ``>= lo`` and, when ``hi`` is given, ``< hi``."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull() & ~F.isnan(c) & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond


def row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with their number, ``_copies``.

    Rows are spread by their content before they are grouped: repeated rows are few, so grouping
    a scan's rows first would hold nearly all of them in memory, however many a file packs.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def quality_profile(df: DataFrame, key_cols: Sequence[str], value_col: str,
                    hi: float = 10.0) -> DataFrame:
    """One row: rows, distinct keys, repeated rows, missing, negative and over-``hi`` values.

    One shuffle: rows are first grouped to ``(distinct row, copies)``; every figure is then
    a sum over those groups. Distinct keys are counted on a struct so that a NULL inside
    the key still counts as a key; repeated rows are ``rows - distinct rows``.
    """
    v = F.col(value_col)
    grouped = row_copies(df)
    copies = F.col("_copies")
    return grouped.agg(
        F.sum(copies).alias("total_rows"),
        F.count_distinct(F.struct(*key_cols)).alias("distinct_keys"),
        (F.sum(copies) - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum(F.when(v.isNull() | F.isnan(v), copies).otherwise(0)).alias("null_values"),
        F.sum(F.when(v < 0, copies).otherwise(0)).alias("negative_values"),
        F.sum(F.when((v > F.lit(hi)) & ~F.isnan(v), copies).otherwise(0)).alias("over_10"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
               ("total_rows", "distinct_keys", "duplicate_rows", "null_values",
                "negative_values", "over_10")])


def stage_report(stage_counts: DataFrame) -> DataFrame:
    """Rows kept and removed per stage from ``(stage_order, stage, rows)`` rows.

    ``removed`` is the previous stage's rows minus this stage's (0 for the first) and
    ``kept_pct`` is rows over the first stage's rows, in percent, 2 decimals. The input has
    one row per stage, so the global window below sees a handful of rows.
    """
    from pyspark.sql import Window
    w = Window.orderBy("stage_order")
    first = F.first("rows").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("rows").over(w)
    return stage_counts.select(
        F.col("stage_order").cast("int").alias("stage_order"), "stage",
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(prev - F.col("rows"), F.lit(0)).cast("bigint").alias("removed"),
        F.round(F.try_divide(F.col("rows") * 100.0, first), 2).cast("double").alias("kept_pct"))
