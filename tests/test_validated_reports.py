"""Reports on completed series, limits, incidents and outages, each against its stored SQL statement."""

import datetime as dt
import os

import pytest
from conftest import assert_matches_sql, data_root
from pyspark.sql import functions as F

from wattsight.operators.intervals import flag_in_intervals, interval_pairs
from wattsight.plans import incidents, limits, readings, settlement, statement, telemetry, validation
from wattsight.streaming import jobs

JOBS = [validation.validated_site_energy, validation.maintenance_verification, jobs.device_outages, limits.limit_excursions,
        readings.landing_completeness, settlement.battery_settlement, incidents.incident_summary, incidents.crisis_triage,
        incidents.crisis_situation_report, telemetry.alert_history, telemetry.biogas_capacity_factor]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_statement(spark, job, folder):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, base), base, statement(job.__name__))


def test_intervals_hold_any_point_in_time(spark):
    """Second-level readings against overlapping, touching and empty intervals, as a theta join finds them."""
    start = dt.datetime(2025, 1, 1)
    readings = spark.range(3000).select((F.col("id") % 3).alias("site"), F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * 97).alias("at"), "id")
    windows = [(site, w, start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b)) for site, w, a, b in
               [(0, 1, 10, 500), (0, 2, 300, 4000), (0, 3, 97, 97), (1, 4, 60, 50), (1, 5, 0, 1), (5, 6, 0, 9000)]]
    intervals = spark.createDataFrame(windows, "site long, w long, a timestamp, b timestamp")
    theta = readings.alias("r").join(intervals.alias("i"), F.expr("r.site = i.site AND r.at BETWEEN i.a AND i.b"))
    want = {(r["id"], r["w"]) for r in theta.select("r.id", "i.w").collect()}
    got = interval_pairs(readings, intervals, ["site"], "at", "a", "b", 3600).select("id", "w").collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
    flagged = flag_in_intervals(readings, intervals, ["site"], "at", "inside", "a", "b", 3600).select("id", "inside").collect()
    assert len(flagged) == 3000 and {r["id"] for r in flagged if r["inside"]} == {i for i, _ in want}


def log_of(spark, *entries):
    """A made-up incident log: one entry per (incident, severity, status, hour)."""
    start = dt.datetime(2025, 1, 5)
    rows = [(i, i % 3, start, "overheating", severity, 1, 10.0 * i, status, None, start + dt.timedelta(hours=hour)) for i, severity, status, hour in entries]
    return spark.createDataFrame(rows, "incident_id long, substation_id long, occurred_at timestamp, incident_type string, severity string, "
                                       "priority int, capacity_lost_pct double, status string, resolved_at timestamp, updated_at timestamp")


@pytest.mark.parametrize("critical,level,kept", [(0, 1, 0), (5, 1, 5), (6, 2, 7), (10, 2, 11), (11, 3, 13)])
def test_crisis_level_decides_what_is_kept(spark, critical, level, kept):
    entries = [(i, " Critical", "open", 1) for i in range(critical)] + [(50, "high", "open", 1), (51, "low", "in_progress", 1)]
    # Resolved since, so it doesn't count; and one that was opened again.
    entries += [(52, "critical", "open", 1), (52, "critical", "resolved", 2)]
    rows = incidents.crisis_triage_frame(log_of(spark, *entries)).collect()
    assert len(rows) == kept and {(r["crisis_level"], r["critical_incidents"]) for r in rows} <= {(level, critical)}
    assert [r["severity_order"] for r in rows] == sorted(r["severity_order"] for r in rows)


def test_another_limit_adds_a_check(spark):
    at = dt.datetime(2025, 1, 5)
    values = [1.0, 11.0, 12.0, 10.0, None, 13.0, 0.5]
    found = spark.createDataFrame([("wind", "W1", "x", at + dt.timedelta(seconds=i), v) for i, v in enumerate(values)],
                                  "hub string, device_id string, measure string, event_ts timestamp, value double").where("value IS NOT NULL")
    high = spark.createDataFrame([("wind", "x", None, 10.0)], limits.LIMIT_SCHEMA)
    both = high.union(spark.createDataFrame([("wind", "x", 1.0, None), ("wind", "y", 1.0, None)], limits.LIMIT_SCHEMA))

    def runs(table):
        return sorted((r["started_at"].second, r["ended_at"].second, r["readings"], r["max_excess"]) for r in limits.excursions_frame(found, table).collect())

    assert runs(high) == [(1, 2, 2, 2.0), (5, 5, 1, 3.0)]
    assert runs(both) == [(1, 2, 2, 2.0), (5, 6, 2, 3.0)]


def test_devices_missing_on_one_path_are_reconciled(spark):
    at = dt.datetime(2025, 1, 5)
    schema = "device_id string, event_ts timestamp, PowerOutputKW double"
    direct = spark.createDataFrame([("D1", at, 10.0), ("D1", at, 20.0), ("D2", at, 5.0)], schema)
    processed = spark.createDataFrame([("D1", at, 10.0), ("D3", at, None)], schema)
    got = {r["device_id"]: (r["direct_events"], r["processed_events"], r["event_diff"], r["avg_power_diff_kw"]) for r in jobs.reconciled_feeds(direct, processed).collect()}
    assert got == {"D1": (2, 1, 1, 5.0), "D2": (1, 0, 1, None), "D3": (0, 1, -1, None)}


def test_reconciliation_shows_redeliveries_only(spark):
    base = os.path.join(data_root(), "sf0.001")
    rows = jobs.feed_reconciliation(spark, base).collect()
    raw = spark.read.parquet(f"{base}/device_events.parquet")
    repeated = telemetry.delivered_events(raw, "biogas").count() - telemetry.hub_events(raw, "biogas").count()
    assert repeated == sum(r["event_diff"] for r in rows) and min(r["event_diff"] for r in rows) == 0
