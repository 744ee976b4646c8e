"""Helpers shared by the corpus jobs: guarded broadcasts and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.sources.sinks import materialize

BROADCAST_ROWS = 200_000
BATCH_BYTES = 2_000_000


def limit_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Hand rows to Python in batches of about ``size`` bytes, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, which cuts its lineage."""
    return materialize(df, name)


def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner",
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a stored ``lookup`` of short rows to ``df`` on ``on``, nulls equal to nulls.

    The lookup is broadcast while it has at most ``max_rows`` rows, which spares ``df`` a
    shuffle; a larger one is joined by shuffling both sides.
    """
    small = lookup.count() <= max_rows
    right = lookup.select(*[F.col(c).alias(f"_on_{c}") for c in on],
                          *[c for c in lookup.columns if c not in on])
    condition = None
    for c in on:
        same = df[c].eqNullSafe(right[f"_on_{c}"])
        condition = same if condition is None else condition & same
    joined = df.join(F.broadcast(right) if small else right, condition, how)
    return joined.drop(*[f"_on_{c}" for c in on])
