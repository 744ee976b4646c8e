"""Ordered rule chains: the first rule whose condition holds gives the label.

A NULL condition counts as false, which is what every rule table of the jobs wants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE default END``."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; NULL when the denominator is NULL or 0 (never raises under ANSI)."""
    return F.try_divide(num, F.when(den != 0, den))


def is_flagged_label(col: Column | str, none_label: str = "None") -> Column:
    """An anomaly label is set when it is neither NULL nor the literal text ``None``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(none_label))
