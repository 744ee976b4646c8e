"""Reports on devices, plants, substations and sites against their SQL statements, and CSV loading."""

import datetime
import os

import pytest
from conftest import assert_matches_sql, data_root

from wattsight.plans import carbon, devices, fraud, reporting_model, settlement, statement
from wattsight.plans.csv_bronze import load_csv_folder
from wattsight.sources.csv_files import has_line_breaks, read_csv, write_csv
from wattsight.sources.sinks import read_published
from wattsight.streaming import jobs

JOBS = [devices.device_register, devices.recurring_faults, devices.feed_roll_call, jobs.live_utilization_by_age,
        carbon.plant_performance, fraud.substation_energy_balance, settlement.site_energy_cost,
        settlement.daily_energy_restatement, settlement.curtailment_schedule]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_statement(spark, job, folder):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, base), base, statement(job.__name__))


def test_register_keeps_known_values(spark):
    entries = [("A", "solar", 2.0, "MW", "31/12/2019", 1), ("A", "solar", None, "kW", " 2020-02-30 ", 2),
               ("A", "biogas", float("nan"), "kW", "2020-1-5", 3), ("B", "solar", -1.0, "kW", None, 1)]
    specs = spark.createDataFrame(entries, "device_id string, hub string, rated_power double, unit string, commissioned_on string, n int") \
        .selectExpr("*", "timestamp_seconds(n) AS recorded_at")
    assert sorted(map(tuple, devices.device_register_frame(specs).collect())) == [
        ("A", "biogas", 2000.0, datetime.date(2019, 12, 31)), ("B", "solar", None, None)]


def test_csv_keeps_every_value(spark, tmp_path):
    # Made-up texts that CSV readers tend to change.
    texts = ["", None, " outer ", 'a "quoted", part', "line\nbreak", "line\r\nbreak", "Île-de-France", "back\\slash\\", '\\"', "NaN"]
    rows = [(t, float("nan") if i == 0 else i / 3, datetime.datetime(2025, 1, 1, 0, 0, 0, i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:1], "text string, value double, at timestamp")
    write_csv(df, f"{tmp_path}/odd_texts.csv")
    (tmp_path / "notes.txt").write_text("not a table")
    profile = load_csv_folder(spark, str(tmp_path), {"odd_texts": df.schema})
    assert sorted(map(tuple, profile.collect())) == [
        ("odd_texts", "at", 11, 0, 10), ("odd_texts", "text", 11, 1, 9), ("odd_texts", "value", 11, 0, 10)]
    loaded = read_published(spark, "bronze_odd_texts")
    assert loaded.exceptAll(df).isEmpty() and df.exceptAll(loaded).isEmpty()


def test_large_csv_file_is_split_between_tasks(spark, tmp_path):
    # Made-up texts with every sign that CSV treats on its own, but no line break.
    texts = ["", None, " outer ", 'a "quoted", part', '"', '","', "carriage\rreturn", "back\\slash\\", "  "]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts * 2000)], "text string, n int").coalesce(1)
    write_csv(df, f"{tmp_path}/one.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        loaded = read_csv(spark, f"{tmp_path}/one.csv", df.schema)
        assert loaded.rdd.getNumPartitions() > 4
        assert loaded.exceptAll(df).isEmpty() and df.exceptAll(loaded).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("record, several", [
    ('"a","b"', False), ('5" pipe,b', False), ('5" pipe,6" pipe', False), ('"a ""b"", c",""', False), ('"""",""', False), ('"",","', False),
    ('"a\nb",c', True), ('a,"\n"', True), ('a,"""\n"""', True), ('5" pipe,"a\nb"', True), ('"a""\nb",c', True), ('"","\n\n"', True)])
def test_records_over_several_lines_are_found(spark, tmp_path, record, several):
    # Made-up records, written as other systems might.
    (tmp_path / "some.csv").write_text(f"x,y\n1,2\n{record}\n3,4\n")
    assert has_line_breaks(spark, str(tmp_path / "some.csv")) == several
    assert read_csv(spark, str(tmp_path / "some.csv"), "x string, y string").count() == 3


def test_broken_relations_are_counted(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    child = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    assert reporting_model.check_relation(parent, child, ["k"]) == (3, 3, 1, 2)
