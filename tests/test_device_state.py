"""Streams that remember each device: drops and outages over many micro-batches, late events and restarts."""

import datetime as dt
import json
import os

import numpy as np
import pytest

from wattsight.sources.telemetry import RAW_SCHEMA
from wattsight.streaming import jobs
from wattsight.streaming.device_state import heard_spans

START = dt.datetime(2025, 1, 30, 6, tzinfo=dt.timezone.utc)


def event(hub, device, minute, **fields):
    """A made-up event ``minute`` minutes after the start."""
    name = {"wind": "TurbineId", "solar": "InverterId", "biogas": "DigesterId", "battery": "BatteryId"}[hub]
    return hub, json.dumps({name: device, "Timestamp": (START + dt.timedelta(minutes=minute)).isoformat(), **fields})


def land(spark, folder, number, events):
    """One landed file of the feed, with offsets that continue from file to file."""
    rows = [(hub, 0, number * 1000 + i, START + dt.timedelta(hours=number), body) for i, (hub, body) in enumerate(events)]
    staged = os.path.join(folder, f"staged-{number}")
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(staged)
    part, = [f for f in os.listdir(staged) if f.endswith(".parquet")]
    os.makedirs(os.path.join(folder, "feed"), exist_ok=True)
    os.link(os.path.join(staged, part), os.path.join(folder, "feed", f"{number}.parquet"))


def minutes(value):
    return None if value is None else (value.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60


def outages(df):
    return {(r["hub"], r["device_id"], minutes(r["silent_since"]), minutes(r["back_at"]), round(r["outage_minutes"], 6)) for r in df.collect()}


def test_outages_are_reported_corrected_and_closed(spark, tmp_path):
    folder, work = str(tmp_path), str(tmp_path / "work")

    def run():
        return outages(jobs.device_outages(spark, folder + "/feed", work, "*.parquet"))

    def notices():
        rows = spark.read.parquet(f"{work}/device_outages/notices").where("notice IS NOT NULL").orderBy("batch_id").collect()
        return [(r["device_id"], r["notice"]) for r in rows]

    land(spark, folder, 1, [event("wind", "W1", m) for m in (0, 10, 30)] + [event("solar", "S1", 0), event("battery", "B1", 30)])
    assert run() == {("wind", "W1", 10, 30, 20), ("solar", "S1", 0, None, 30)}
    assert notices() == [("S1", "SILENT")]
    # A late event splits the first outage; the inverter is back; now the whole wind hub is silent.
    land(spark, folder, 2, [event("wind", "W1", 18), event("solar", "S1", 45), event("battery", "B1", 40)])
    assert run() == {("wind", "W1", 18, 30, 12), ("wind", "W1", 30, None, 15), ("solar", "S1", 0, 45, 45)}
    assert notices() == [("S1", "SILENT"), ("S1", "BACK"), ("W1", "SILENT")]
    # A rerun without new files changes nothing, and a late event can end an outage for good.
    assert len(run()) == 3
    land(spark, folder, 3, [event("wind", "W1", m) for m in (24, 36, 44)])
    assert run() == {("solar", "S1", 0, 45, 45)}


def test_drops_are_placed_in_time_order(spark, tmp_path):
    folder, work = str(tmp_path), str(tmp_path / "work")

    def run():
        drops = jobs.sudden_drops(spark, folder + "/feed", work, "*.parquet").collect()
        return {(r["device_id"], minutes(r["event_ts"]), r["previous_value"], r["value"], r["drop"]) for r in drops}

    def solar(minute, power, sun=500):
        return event("solar", "S1", minute, PowerOutputKW=power, Irradiance=sun)

    land(spark, folder, 1, [solar(0, 100.0), event("biogas", "D1", 0, pH=7.2)])
    assert run() == set()
    # The last readings come from the state, not from this batch.
    land(spark, folder, 2, [solar(10, 50.0), solar(5, 1.0, sun=100), event("biogas", "D1", 1, pH=6.8)])
    assert run() == {("S1", 10, 100.0, 50.0, 50.0), ("D1", 1, 7.2, 6.8, 0.4)}
    # A late reading between the two takes the drop over.
    land(spark, folder, 3, [solar(7, 60.0)])
    assert run() == {("S1", 7, 100.0, 60.0, 40.0), ("D1", 1, 7.2, 6.8, 0.4)}


@pytest.mark.parametrize("seed", range(5))
def test_spans_do_not_depend_on_the_order(seed):
    random = np.random.default_rng(seed)
    times = random.integers(0, 2000, 60)
    whole = heard_spans(times, [], [], 40)
    for _ in range(5):
        firsts, lasts = [], []
        for part in np.array_split(random.permutation(times), 7):
            firsts, lasts = heard_spans(part, firsts, lasts, 40)
        assert (firsts, lasts) == whole
    gaps = np.diff(np.sort(times))
    assert len(whole[0]) == 1 + (gaps > 40).sum()
