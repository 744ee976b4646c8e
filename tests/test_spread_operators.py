"""Operators that spread one large group or series over many tasks, against their plain forms."""

import datetime as dt

import pytest
from conftest import assert_matches_sql, assert_same_rows
from pyspark.sql import functions as F
from test_device_state import event, land

from wattsight.operators.stats import exact_percentiles, selected_percentiles
from wattsight.operators.timeseries import exp_smooth, exp_smooth_spread
from wattsight.plans import fraud, gold, sketches, statement
from wattsight.sources.sinks import read_published
from wattsight.sources.tables import Tables
from wattsight.streaming import jobs


def uneven(spark, rows=20_000):
    """Made-up values in which one group holds nine tenths, with ties, far outliers, NULLs and a group of one value."""
    g = F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") % 20 == 0, F.lit(None).cast("string")).otherwise(F.concat(F.lit("g"), F.col("id") % 70))
    v = F.round(F.exp(F.pmod(F.xxhash64("id"), F.lit(2000)) / 250.0), 2)
    v = F.when(F.col("id") % 997 == 0, 1e12).when(F.col("id") % 13 == 0, F.lit(None)).when(F.col("id") % 70 == 10, 5.0).otherwise(v)
    return spark.range(rows).select("id", g.alias("g"), v.alias("v"))


@pytest.mark.parametrize("keys", [["g"], []])
def test_selection_equals_exact_percentiles(spark, keys):
    ps = {"least": 1, "p10": 1000, "p50": 5000, "p999": 9990, "most": 10000}
    want = exact_percentiles(uneven(spark), keys, "v", ps)
    assert_same_rows(selected_percentiles(uneven(spark), keys, "v", ps, bins=64), want.columns, want.collect())


def test_spread_smoothing_equals_the_sequential_one(spark):
    start = dt.datetime(2025, 1, 1)
    series = uneven(spark, 5000).where("v < 1e9 AND g IS NOT NULL").select("g", F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * 60).alias("ts"), "v")
    series = series.union(spark.createDataFrame([("single", start, 7.0)], "g string, ts timestamp, v double"))
    want = exp_smooth(series, "g", "ts", "v", 0.2, "s")
    got = exp_smooth_spread(series, "g", "ts", "v", 0.2, "s")
    assert_same_rows(got, want.columns, want.collect())
    assert exp_smooth_spread(series.limit(0), "g", "ts", "v").isEmpty()


def test_sketches_of_days_give_the_months(spark, sf001):
    sketches.weekly_consumption_profile(spark, sf001)
    months = {(r["client_type"], r["period_start"].month): r for r in sketches.period_profile(read_published(spark, "meter_day_sketches"), "month").collect()}
    exact = fraud.segment_profile(spark, sf001).collect()
    values = {}
    for r in fraud.meter_readings(Tables(spark, sf001)).where("consumption_kwh > 0").select("client_type", F.month("reading_date").alias("m"), "consumption_kwh").collect():
        values.setdefault((r["client_type"], r["m"]), []).append(r["consumption_kwh"])
    assert len(months) == len(exact) > 0
    for r in exact:
        found, all_values = months[r["client_type"], r["month"]], values[r["client_type"], r["month"]]
        assert abs(found["meters"] - r["meters"]) <= max(1, 0.03 * r["meters"]) and round(found["avg_kwh"], 2) == pytest.approx(r["avg_kwh"], abs=0.011)
        for p in (10, 50, 90):
            below, upto = (sum(f(v, found[f"p{p}_kwh"]) for v in all_values) / len(all_values) for f in (float.__lt__, float.__le__))
            assert below - 0.015 <= p / 100 <= upto + 0.015


def test_cube_matches_statement(spark, sf0001):
    assert_matches_sql(gold.reporting_measures_cube(spark, sf0001), sf0001, statement("reporting_measures_cube"))


def test_alerts_are_raised_once_when_their_window_closes(spark, tmp_path):
    folder, work = str(tmp_path), str(tmp_path / "work")

    def run():
        rows = jobs.closed_alerts(spark, folder + "/feed", work, "*.parquet").collect()
        late = read_published(spark, "late_events").collect()
        return sorted((r["rule"], r["device_id"], r["window_start"].minute, r["value"]) for r in rows), [(r["device_id"], r["events"]) for r in late]

    hot = [event("wind", "W1", 0.2, GeneratorTempC=97.0), event("wind", "W1", 0.5, GeneratorTempC=99.0), event("wind", "W2", 0, GeneratorTempC=60.0)]
    land(spark, folder, 1, [*hot, event("biogas", "D1", 0, pH=6.2), event("biogas", "D1", 1, pH=6.4), event("wind", "W1", 5, GeneratorTempC=96.0)])
    assert run() == ([], [])
    land(spark, folder, 2, [event("solar", "S1", 13, PowerOutputKW=5000.0), event("wind", "W1", 13, GeneratorTempC=50.0), event("biogas", "D1", 13, pH=7.0)])
    raised = [("DIGESTER_ACID", "D1", 0, pytest.approx(6.3)), ("TURBINE_OVERHEAT", "W1", 0, 99.0)]
    assert run() == (raised, [])
    # Too late for its window: counted, but the alert stays as it was sent.
    land(spark, folder, 3, [event("wind", "W1", 0.7, GeneratorTempC=120.0)])
    assert run() == (raised, [("W1", 1)])
