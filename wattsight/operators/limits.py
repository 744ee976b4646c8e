"""Values against limits that are rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_excess(df: DataFrame, limits: DataFrame, on: Sequence[str], value: str) -> DataFrame:
    """Add ``excess``, how far ``value`` lies beyond its limits; NULL if it lies inside or has none.

    ``limits`` has ``low`` and ``high`` per key; the limits themselves are allowed and NULL means no check. A key with
    several rows gives each value a row per limit, so another row adds a check.
    """
    v = F.col(value)
    excess = F.when(v < F.col("low"), F.col("low") - v).when(v > F.col("high"), v - F.col("high"))
    return df.join(limits.select(*on, "low", "high"), list(on), "left").withColumn("excess", excess).drop("low", "high")
