"""Join helpers: attaching scalars, semi joins that never multiply rows, enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar_row(one_row: DataFrame) -> dict:
    """Evaluate a one-row aggregate (an uncorrelated scalar subquery) on the cluster and
    return its values; only that single row reaches the driver."""
    rows = one_row.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0].asDict()


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row aggregate to each row of ``df`` as a literal."""
    values = scalar_row(one_row)
    types = dict(one_row.dtypes)
    return df.withColumns({k: F.lit(v).cast(types[k]) for k, v in values.items()})


def keep_matching(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a match in ``other``; each row kept once however many match."""
    return df.join(other.select(*on), list(on), "left_semi")
