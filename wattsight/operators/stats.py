"""Exact and approximate group statistics that Spark has no single built-in for.

Exact discrete percentiles are computed from per-value counts: rows are first combined to
``(group, value, count)`` map-side, so a hot group costs one row per *distinct value*
rather than one per reading. A window over each group's distinct values then yields the
cumulative count, and the percentile is the smallest value whose cumulative count reaches
``p`` of the group. Percentiles are given in basis points and compared with integer
arithmetic, so ``p * n`` never suffers a rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value_col: str,
                      percentiles: dict[str, int]) -> DataFrame:
    """Per group, for each ``name -> basis points`` entry, the smallest value ``v`` such that
    at least that share of the group's non-NULL values are ``<= v``."""
    keys = list(keys)
    counts = (df.filter(F.col(value_col).isNotNull() & ~F.isnan(value_col))
              .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n")))
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    cum = F.sum("_n").over(part.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0))
    tot = F.sum("_n").over(part)
    ranked = counts.select(*keys, value_col, cum.alias("_cum"), tot.alias("_tot"))
    aggs = [F.min(F.when(F.col("_cum") * 10000 >= F.col("_tot") * bp, F.col(value_col))).alias(name)
            for name, bp in percentiles.items()]
    return ranked.groupBy(*keys).agg(*aggs)


def selected_percentiles(df: DataFrame, keys: Sequence[str], value_col: str, percentiles: dict[str, int], bins: int = 4096) -> DataFrame:
    """The same percentiles as ``exact_percentiles`` for groups too large for one task.

    The value range of every group is cut into ``bins``. Counts per bin tell which one holds a percentile and how many values
    lie below, and only the values of that bin are then put in order. No window sees more than the
    bins of a group or the different values of one bin.
    """
    keys = list(keys)
    value = F.col(value_col)
    counts = df.filter(value.isNotNull() & ~F.isnan(value_col)).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    span = counts.groupBy(*keys).agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"), F.sum("_n").alias("_tot")).alias("s")
    same = reduce(and_, [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]) if keys else F.lit(True)
    place = F.coalesce(F.floor(F.try_divide((value - F.col("_lo")) * bins, F.col("_hi") - F.col("_lo"))), F.lit(0)).cast("int")
    binned = counts.alias("c").join(span, same).select("c.*", "_tot", place.alias("_bin"))
    sums = binned.groupBy(*keys, "_bin", "_tot").agg(F.sum("_n").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bin"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(bp).alias("bp")) for name, bp in percentiles.items()]))
    holding = (sums.withColumn("_upto", upto).withColumn("_p", wanted)
               .where((F.col("_upto") * 10000 >= F.col("_tot") * F.col("_p.bp")) & ((F.col("_upto") - F.col("_n")) * 10000 < F.col("_tot") * F.col("_p.bp")))
               .select(*[F.col(k).alias(f"_h{i}") for i, k in enumerate(keys)], F.col("_bin").alias("_hbin"), (F.col("_upto") - F.col("_n")).alias("_below"), "_p"))
    inside = binned.join(holding, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_h{i}")) for i, k in enumerate(keys)], F.col("_bin") == F.col("_hbin")))
    rank = F.col("_below") + F.sum("_n").over(Window.partitionBy(*keys, "_p").orderBy(value_col))
    found = inside.withColumn("_rank", rank).where(F.col("_rank") * 10000 >= F.col("_tot") * F.col("_p.bp"))
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("_p.name") == name, value)).alias(name) for name in percentiles])


def approx_percentiles(df: DataFrame, keys: Sequence[str], value_col: str,
                       percentiles: dict[str, int], accuracy: int = 10000) -> DataFrame:
    """``percentile_approx``: rank error at most ``1 / accuracy`` of the group's count."""
    aggs = [F.percentile_approx(value_col, bp / 10000.0, accuracy).alias(name)
            for name, bp in percentiles.items()]
    return df.filter(F.col(value_col).isNotNull() & ~F.isnan(value_col)).groupBy(*keys).agg(*aggs)


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str, alias: str) -> DataFrame:
    """Most frequent non-NULL value per group, ties to the smaller value."""
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value_col), F.struct(-F.col("_n"), F.col(value_col))).alias(alias))


def arg_max(df: DataFrame, keys: Sequence[str], order: Column, carry: Sequence[str]) -> DataFrame:
    """Per group, the ``carry`` columns of the row with the largest ``order`` value.

    ``order`` is usually a struct so that ties are broken explicitly; rows with a NULL
    ordering value are ignored by ``max_by``.
    """
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*carry), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in carry])
