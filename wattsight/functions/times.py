"""Timestamp parsing and calendar fields (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three text layouts of landed reading times, tried in this order.
READING_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def parse_timestamp(col: Column | str, formats=READING_TIME_FORMATS) -> Column:
    """First format that parses the trimmed text; NULL when none does (never raises).

    For the reading-time layouts the text's shape tells which one can match (a ``T`` at
    position 11, a ``/`` at position 3, else the space layout), so each row is parsed once;
    only when that guess fails is the full chain tried, which keeps the result identical
    to trying every format in order.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    full = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])
    if tuple(formats) != READING_TIME_FORMATS:
        return full
    iso, dmy, ymd = (F.lit(f) for f in READING_TIME_FORMATS)
    guess = (F.when(F.substring(text, 11, 1) == "T", F.try_to_timestamp(text, iso))
             .when(F.substring(text, 3, 1) == "/", F.try_to_timestamp(text, dmy))
             .otherwise(F.try_to_timestamp(text, ymd)))
    return F.coalesce(guess, full)


def parse_iso_offset(col: Column | str) -> Column:
    """ISO 8601 timestamp that must carry a UTC offset (``Z`` or ``+hh:mm``); else NULL."""
    text = F.col(col) if isinstance(col, str) else col
    has_offset = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(has_offset, text.try_cast("timestamp"))


def hour_floor(col: Column | str) -> Column:
    return F.date_trunc("hour", F.col(col) if isinstance(col, str) else col)


def epoch_seconds(col: Column | str) -> Column:
    """Seconds since the epoch; used as the ordering key of time-based window frames."""
    return F.unix_seconds(F.col(col) if isinstance(col, str) else col)


def day_of_week(col: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(F.col(col) if isinstance(col, str) else col)


def is_weekend(col: Column | str) -> Column:
    return day_of_week(col).isin(1, 7)


def bin_start(col: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-wide bin, aligned to multiples of the width since the epoch."""
    c = F.col(col) if isinstance(col, str) else col
    width = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / width) * width)
