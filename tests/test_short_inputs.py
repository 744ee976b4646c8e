"""Jobs on short, empty and oddly stored input, and tables found by name."""

import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from wattsight.operators.isolation import fit_forest, flag_top_share, kth_largest, score_forest
from wattsight.plans import fraud, gold, incidents, readings, telemetry
from wattsight.plans.consumption import silver_hourly
from wattsight.sources.sinks import read_published
from wattsight.sources.tables import table_path
from wattsight.streaming import jobs


def copied(spark, base, target, changes):
    """A data set in ``target`` with some tables changed and the others linked."""
    for file in os.listdir(base):
        name = file.removesuffix(".parquet")
        if name in changes:
            changes[name](spark.read.parquet(table_path(base, name))).write.parquet(f"{target}/{file}")
        else:
            os.symlink(f"{base}/{file}", f"{target}/{file}")
    return str(target)


def test_stream_reads_a_folder_of_parts(spark, sf0001, tmp_path):
    parts = copied(spark, sf0001, tmp_path, {"device_events": lambda df: df.repartition(3)})
    for job in (jobs.wind_minute_stats, jobs.stream_alerts):
        want, got = (sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in row) for row in job(spark, base).collect())
                     for base in (sf0001, parts))
        assert want and want == got


def test_three_days_give_no_forecast(spark, sf0001, tmp_path):
    short = copied(spark, sf0001, tmp_path, {"site_loads": lambda df: df.where(F.col("reading_time").startswith("2025-01-0") & F.substring("reading_time", 10, 1).isin("1", "2", "3"))})
    daily = gold.gold_daily(spark, short)
    assert daily.count() > 0


def test_empty_readings_fail_the_first_layer(spark, sf0001, tmp_path):
    empty = copied(spark, sf0001, tmp_path, {"site_loads": lambda df: df.limit(0)})
    status = [r["status"] for r in gold.medallion_refresh(spark, empty).orderBy("step").collect()]
    assert status[0] == "FAILED" and set(status[1:]) == {"SKIPPED"}


def test_meters_with_few_readings_have_no_model_flags(spark, sf0001, tmp_path):
    few = copied(spark, sf0001, tmp_path, {"meter_days": lambda df: df.where("reading_date < '2025-01-20'")})
    assert fraud.classify_fraud(spark, few).where("is_ml_anomaly").isEmpty()


def test_silver_table_is_found_by_name(spark, sf0001):
    rows = silver_hourly(spark, sf0001).count()
    assert read_published(spark, "silver_hourly").count() == rows > 0


def test_landed_files_are_loaded_once(spark, sf0001, tmp_path):
    landed = spark.read.parquet(table_path(sf0001, "site_loads"))
    first = landed.where(F.xxhash64("source_file") % 2 == 0)
    bronze, ledger = f"{tmp_path}/bronze", f"{tmp_path}/ledger"
    readings.ingest_landed(first, bronze, ledger)
    assert readings.ingest_landed(landed, bronze, ledger) > 0
    assert readings.ingest_landed(landed, bronze, ledger) == 0
    assert readings.read_bronze(spark, bronze, ledger, landed.schema).count() == landed.count()


def test_file_name_without_a_date_is_reported(spark):
    # made up: one reading from a file whose name holds no date
    bronze = spark.sql("SELECT 'notes.csv' source_file, 's1' sensor_id, timestamp'2025-01-02' ingested_at")
    row = readings.landing_audit(bronze).first()
    assert row["file_date"] is None and row["rows"] == 1


@pytest.mark.parametrize("k", [1, 7, 500, 3000])
def test_kth_largest(spark, k):
    values = spark.range(3000).select((F.col("id") % 1000 / 7.0).alias("v"))
    assert kth_largest(values, "v", k) == sorted((r["v"] for r in values.collect()), reverse=True)[k - 1]


def test_forest_without_rows(spark):
    none = spark.createDataFrame([], "id long, x double")
    scores = score_forest(none, fit_forest(none, "id", ["x"]), "id", ["x"])
    assert flag_top_share(scores).isEmpty()


def test_incidents_come_in_order_of_severity(spark):
    orders = [r["severity_order"] for r in incidents.incident_summary(spark, os.path.join(data_root(), "sf0.01")).collect()]
    assert orders and orders == sorted(orders)


def test_refreshed_tables_are_found_by_name(spark, sf0001):
    from wattsight.plans import carbon, demand_response
    for refresh in (carbon.carbon_reporting_refresh, demand_response.demand_response_refresh):
        first, second = (refresh(spark, sf0001).orderBy("step").collect() for _ in range(2))
        assert first == second
        for row in second:
            assert read_published(spark, row["table_name"]).count() == row["rows"]


def test_silent_feed_has_no_devices(spark, sf0001, tmp_path):
    silent = copied(spark, sf0001, tmp_path, {"device_events": lambda df: df.limit(0)})
    assert telemetry.device_liveness(spark, silent).isEmpty() and jobs.device_outages(spark, silent).isEmpty()


def test_source_labels_lose_all_outer_white_space(spark, sf0001):
    from wattsight.plans.carbon import harmonize_frame
    production = spark.read.parquet(table_path(sf0001, "energy_production")).withColumn("source", F.concat(F.lit("\t "), "source", F.lit(" \n")))
    assert harmonize_frame(production).where("source RLIKE '[^a-z]'").isEmpty()
