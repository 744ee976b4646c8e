"""Operators on small rows built here, checked against brute-force versions."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattsight.functions.times import parse_timestamp
from wattsight.operators.intervals import flag_intervals
from wattsight.operators.isolation import fit_forest, flag_top_share, score_forest
from wattsight.operators.quality import row_copies
from wattsight.operators.regression import fit_ridge
from wattsight.operators.stats import exact_percentiles, most_frequent
from wattsight.operators.timeseries import exp_smooth


def brute_percentile(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(vals)
    for v in vals:
        if sum(1 for x in vals if x <= v) >= p * n - 1e-12:
            return v


def test_exact_percentiles_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [("a", float(x)) for x in rng.integers(0, 20, 57)] + [("b", 5.0)] + [("a", None), ("a", float("nan"))]
    rows += [("c", float(x)) for x in [1, 1, 1, 2, 2, 3, 10]]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", {"p05": 500, "p10": 1000, "p50": 5000, "p90": 9000}).collect()}
    for k in "abc":
        vals = [v for kk, v in rows if kk == k]
        for name, p in [("p05", 0.05), ("p10", 0.1), ("p50", 0.5), ("p90", 0.9)]:
            assert got[k][name] == brute_percentile(vals, p), (k, name)


def test_most_frequent_ties_to_smaller(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, "z")], "k int, v string")
    got = {r["k"]: r["m"] for r in most_frequent(df, ["k"], "v", "m").collect()}
    assert got == {1: "a", 2: "z"}


def test_parse_timestamp_formats(spark):
    df = spark.createDataFrame([(" 2025-01-05T10:15:00",), ("05/01/2025 10:15:00",), ("2025-01-05 10:15:00",),
                                ("2025-02-30 10:00:00",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    t = dt.datetime(2025, 1, 5, 10, 15)
    assert got[:3] == [t, t, t] and got[3:] == [None, None, None]


def test_flag_intervals_matches_theta_join(spark):
    base = dt.datetime(2025, 1, 1)
    hours = [("s1", base + dt.timedelta(hours=h)) for h in range(30)] + [("s2", base + dt.timedelta(hours=h)) for h in range(5)]
    df = spark.createDataFrame(hours, "site_id string, hour_ts timestamp")
    # Overlapping windows, one starting off the hour, one ending exactly on an hour, one empty.
    win = [("s1", base + dt.timedelta(hours=2, minutes=15), base + dt.timedelta(hours=5)),
           ("s1", base + dt.timedelta(hours=4), base + dt.timedelta(hours=8, minutes=59)),
           ("s1", base + dt.timedelta(hours=20, minutes=10), base + dt.timedelta(hours=20, minutes=50)),
           ("s3", base, base + dt.timedelta(hours=3))]
    w = spark.createDataFrame(win, "site_id string, start_time timestamp, end_time timestamp")
    got = {(r["site_id"], r["hour_ts"]): r["m"] for r in flag_intervals(df, w, "site_id", "hour_ts", "m").collect()}
    assert len(got) == len(hours)
    for site, ts in hours:
        want = any(s == site and a <= ts <= b for s, a, b in win)
        assert got[(site, ts)] == want, (site, ts)


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * [1.0, 5.0, 0.1] + [0, 10, 3]
    y = x @ [2.0, -0.5, 10.0] + 4 + rng.normal(scale=0.3, size=300)
    rows = [tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = fit_ridge(df, ["a", "b", "c"], "y", 0.01)
    mu, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mu) / sd
    m = len(y)
    w = np.linalg.solve(z.T @ z / m + 0.01 * np.eye(3), z.T @ (y - y.mean()) / m)
    assert np.allclose(model.coefficients, w, rtol=1e-8)
    assert math.isclose(model.intercept, y.mean(), rel_tol=1e-12)
    pred = np.array([r[0] for r in df.select(model.predict()).collect()])
    assert np.allclose(pred, z @ w + y.mean())


def test_isolation_forest_finds_planted_outliers_and_ignores_partitioning(spark):
    rng = np.random.default_rng(3)
    normal = rng.normal(size=(600, 3))
    planted = rng.normal(size=(6, 3)) * 0.2 + 8
    rows = [(i, *map(float, r)) for i, r in enumerate(np.vstack([normal, planted]))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    feats = ["a", "b", "c"]
    nodes = fit_forest(df, "id", feats, n_trees=50, sample_size=128, seed=42)
    flagged = flag_top_share(score_forest(df, nodes, "id", feats, 128), share=0.01)
    top = {r["id"] for r in flagged.filter("is_anomaly").collect()}
    assert len(top & set(range(600, 606))) >= 5
    again = score_forest(df.repartition(7), fit_forest(df.repartition(5), "id", feats, 50, 128, 42), "id", feats, 128)
    a = {r["id"]: r["anomaly_score"] for r in score_forest(df, nodes, "id", feats, 128).collect()}
    b = {r["id"]: r["anomaly_score"] for r in again.collect()}
    assert all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)


def test_exp_smooth_matches_recurrence(spark):
    base = dt.datetime(2025, 1, 1)
    vals = [3.0, 5.0, 4.0, 10.0, 0.0]
    rows = [("s", base + dt.timedelta(hours=h), v) for h, v in zip([0, 1, 3, 4, 9], vals)] + [("t", base, 7.0)]
    df = spark.createDataFrame(rows[::-1], "site_id string, hour_ts timestamp, load_mw double")
    got = {(r["site_id"], r["hour_ts"]): r["smoothed_mw"] for r in exp_smooth(df, "site_id", "hour_ts", "load_mw").collect()}
    s = vals[0]
    expect = [s]
    for v in vals[1:]:
        s = 0.3 * v + 0.7 * s
        expect.append(s)
    for (site, ts, _), e in zip(rows[:5], expect):
        assert math.isclose(got[(site, ts)], e)
    assert got[("t", base)] == 7.0


def test_landing_ingest_loads_each_file_once(spark, tmp_path):
    from wattsight.plans.readings import ingest_landed, landing_audit, read_bronze
    # Made-up landed rows for the test: one file with a repeated row, one file arriving late.
    rows = [("2025-01-01T00:00:00", "S1", "N1", 1.0, 230.0, 50.0, "OK", "x/N1_20250101.csv", dt.datetime(2025, 1, 2, 1)),
            ("2025-01-01T00:00:00", "S1", "N1", 1.0, 230.0, 50.0, "OK", "x/N1_20250101.csv", dt.datetime(2025, 1, 2, 1)),
            ("2025-01-01T00:15:00", "S1", "N2", 2.0, 230.0, 50.0, "OK", "x/N2_20250101.csv", dt.datetime(2025, 1, 4, 3))]
    schema = ("reading_time string, site_id string, sensor_id string, consumption_mw double, voltage_v double, "
              "frequency_hz double, status string, source_file string, ingested_at timestamp")
    first = spark.createDataFrame(rows[:2], schema)
    everything = spark.createDataFrame(rows, schema)
    bronze, ledger = str(tmp_path / "bronze"), str(tmp_path / "ledger")
    assert ingest_landed(first, bronze, ledger) == 1
    # A batch written but never recorded (a stop between the two writes) stays invisible.
    everything.filter("sensor_id = 'N2'").write.parquet(os.path.join(bronze, "batch=orphan"))
    assert ingest_landed(everything, bronze, ledger) == 1
    assert ingest_landed(everything, bronze, ledger) == 0
    table = read_bronze(spark, bronze, ledger, everything.schema)
    assert table.count() == 3
    audit = {r["source_file"]: r for r in landing_audit(table).collect()}
    assert audit["x/N1_20250101.csv"]["rows"] == 2 and not audit["x/N1_20250101.csv"]["late"]
    assert audit["x/N2_20250101.csv"]["late"]


def test_hub_body_validation(spark):
    from wattsight.sources.telemetry import validity
    # Made-up event bodies for the test: valid, redelivered, cut off, no id, no offset.
    ok = '{"TurbineId": "WT1", "Timestamp": "2025-01-30T06:00:00.5+00:00", "PowerOutputKW": 0}'
    rows = [("wind", 0, 1, dt.datetime(2025, 1, 30, 6), ok), ("wind", 0, 9, dt.datetime(2025, 1, 30, 7), ok),
            ("wind", 1, 2, dt.datetime(2025, 1, 30, 6), '{"TurbineId": "WT1", "Timest'),
            ("wind", 1, 3, dt.datetime(2025, 1, 30, 6), '{"TurbineId": "", "Timestamp": "2025-01-30T06:00:00Z"}'),
            ("wind", 1, 4, dt.datetime(2025, 1, 30, 6), '{"TurbineId": "WT1", "Timestamp": "2025-01-30T06:00:00"}'),
            ("other", 1, 5, dt.datetime(2025, 1, 30, 6), ok)]
    df = spark.createDataFrame(rows, "hub string, partition_id int, seq bigint, enqueued_at timestamp, body string")
    got = {(r["hub"], r["seq"]): r["valid"] for r in validity(df).collect()}
    assert got == {("wind", 1): True, ("wind", 9): True, ("wind", 2): False, ("wind", 3): False, ("wind", 4): False,
                   ("other", 5): False}


def test_row_copies_are_grouped_only_after_they_are_spread(spark):
    rows = [("a", 1.5), ("a", 1.5), ("a", None), ("a", None), (None, float("nan")), (None, float("nan")), ("b", 0.0), ("b", -0.0), ("b", 1.0)]
    found = row_copies(spark.createDataFrame(rows, "k string, v double").repartition(3))
    assert sorted((str(r["k"]), str(r["v"]).lstrip("-"), r["_copies"]) for r in found.collect()) == [
        ("None", "nan", 2), ("a", "1.5", 2), ("a", "None", 2), ("b", "0.0", 2), ("b", "1.0", 1)]
    # A scan that groups its own rows holds all of them: nothing may be grouped below the shuffle by content.
    plan = row_copies(spark.range(9).selectExpr("id % 4 AS k"))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning", 1)
    assert "Aggregate" in above and "Aggregate" not in below
