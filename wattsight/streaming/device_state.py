"""What is remembered of each device between micro-batches, in Spark's state store.

Two followers read the stream of parsed events, keyed by hub and device:

* the *readings* follower keeps the last day of a measure in time order and pairs each new
  reading with the one before it. A late reading takes its place, and the reading after it
  is paired anew;
* the *silence* follower keeps the spans in which a device was heard without a long pause.
  A late event may widen, join or split them, so the spans never depend on the order
  of arrival. A timer reports a silence while it lasts.

Both read the ``clock`` column, the latest event time of all hubs when an event came in. It
never goes back, so no event counts as late for Spark's watermark and none is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SECOND = 1_000_000
KEPT_READINGS = 24 * 3600 * SECOND
SILENCE = 600 * SECOND

PAIRS = "hub string, device_id string, at long, value double, previous_value double, corrected boolean"
READING = np.dtype([("at", np.int64), ("value", np.float64)])
NOTICES = "hub string, device_id string, notice string, silent_since long, back_at long, firsts array<long>, lasts array<long>"


def paired_readings(readings: DataFrame) -> DataFrame:
    """Each reading with the value before it, from a stream of ``hub, device_id, event_ts, value, clock``.

    Readings of one time are ordered by value, and equal ones count once. ``corrected`` marks a reading that
    was paired before and has another predecessor now. Readings more than a day older than the
    device's latest are not kept, so later arrivals than that are paired with what is left.
    """
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.frombuffer(bytes(state.get[0]), READING) if state.exists else np.zeros(0, READING)
        parts = [np.rec.fromarrays([b["at"], b["value"]], dtype=READING) for b in batches]
        series = np.unique(np.concatenate([known, *parts]))
        new = ~np.isin(series, known)
        state.update((series[series["at"] >= series["at"][-1] - KEPT_READINGS].tobytes(),))
        at = np.flatnonzero(new[1:] | new[:-1]) + 1
        yield pd.DataFrame({"hub": key[0], "device_id": key[1], "at": series["at"][at], "value": series["value"][at],
                            "previous_value": series["value"][at - 1], "corrected": ~new[at]})

    keyed = readings.select("hub", "device_id", F.unix_micros("event_ts").alias("at"), "value")
    return keyed.groupBy("hub", "device_id").applyInPandasWithState(
        follow, PAIRS, "series binary", "append", GroupStateTimeout.NoTimeout)


def heard_spans(times: np.ndarray, firsts: list[int], lasts: list[int], pause: int) -> tuple[list[int], list[int]]:
    """Spans without a pause longer than ``pause``, from earlier spans and the times of more events."""
    starts = np.concatenate([np.asarray(firsts, np.int64), times])
    ends = np.concatenate([np.asarray(lasts, np.int64), times])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    cut = np.flatnonzero(starts[1:] - ends[:-1] > pause)
    return starts[np.append(0, cut + 1)].tolist(), ends[np.append(cut, len(ends) - 1)].tolist()


def silences(events: DataFrame, pause: int = SILENCE) -> DataFrame:
    """Spans in which each device was heard, and notices of silences, from a stream of ``hub, device_id, event_ts, clock``.

    Every device heard in a micro-batch gives a row with all its spans. When the clock has moved more than ``pause``
    microseconds past a device's last event, a row with the notice ``SILENT`` follows without waiting for the device, and one with
    ``BACK`` once it is heard again.
    """
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts, reported = state.get if state.exists else ([], [], None)
        notice = since = back = None
        if state.hasTimedOut:
            notice, since, reported = "SILENT", lasts[-1], lasts[-1]
        else:
            times = np.concatenate([b["at"].to_numpy(np.int64) for b in batches])
            firsts, lasts = heard_spans(times, list(firsts), list(lasts), pause)
            if reported is not None and lasts[-1] > reported:
                notice, since, back, reported = "BACK", reported, int(times[times > reported].min()), None
        state.update((firsts, lasts, reported))
        if reported is None:
            state.setTimeoutTimestamp(max((lasts[-1] + pause) // 1000, state.getCurrentWatermarkMs()) + 1)
        yield pd.DataFrame({"hub": [key[0]], "device_id": [key[1]], "notice": [notice], "silent_since": pd.array([since], "Int64"),
                            "back_at": pd.array([back], "Int64"), "firsts": [firsts], "lasts": [lasts]})

    # The clock never goes back; a second's delay keeps events that come in while it stands still.
    keyed = (events.withWatermark("clock", "1 second")
             .select("hub", "device_id", "clock", F.unix_micros("event_ts").alias("at")))
    return keyed.groupBy("hub", "device_id").applyInPandasWithState(
        follow, NOTICES, "firsts array<long>, lasts array<long>, reported long", "append", GroupStateTimeout.EventTimeTimeout)


def outages_from_spans(spans: DataFrame, pause: int = SILENCE) -> DataFrame:
    """Silences of more than ``pause`` microseconds from each device's latest spans.

    A device's last span ends in an open silence if any device of any hub was heard more than
    ``pause`` later; its length then runs up to that latest event.
    """
    latest = spans.agg(F.max(F.array_max("lasts"))).first()[0]
    end = F.lit(latest).cast("long")
    row = spans.select("hub", "device_id", F.posexplode("lasts").alias("i", "since"), "firsts")
    row = row.withColumn("back", F.get("firsts", F.col("i") + 1))
    row = row.where(F.coalesce("back", end) - F.col("since") > pause)
    return row.select("hub", "device_id", F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros("back").alias("back_at"),
                      ((F.coalesce("back", end) - F.col("since")) / (60.0 * SECOND)).alias("outage_minutes"))
