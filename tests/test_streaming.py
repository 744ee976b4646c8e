"""Streams equal their batch form, over several micro-batches and across a restart."""

import os
import shutil

import pytest
from conftest import assert_same_rows

from wattsight.plans import telemetry
from wattsight.streaming import jobs


def _split_feed(spark, base, folder, parts=4):
    """Write the raw feed as ``parts`` files in delivery order (one micro-batch each)."""
    from pyspark.sql import functions as F
    raw = spark.read.parquet(os.path.join(base, "device_events.parquet"))
    ordered = raw.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("enqueued_at", "partition_id", "seq")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"feed-{i:02d}.parquet")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p + ".dir")
        inner = [f for f in os.listdir(p + ".dir") if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(p + ".dir", inner), p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def feed(spark, sf0001, tmp_path_factory):
    staging = str(tmp_path_factory.mktemp("staging"))
    files = _split_feed(spark, sf0001, staging, parts=4)
    return files


def _feed_dir(tmp_path, files, upto):
    d = tmp_path / "feed"
    d.mkdir(exist_ok=True)
    for f in files[:upto]:
        target = d / os.path.basename(f)
        if not target.exists():
            os.link(f, target)
    return str(d)


CASES = [
    ("wind_minute_stats", jobs.wind_minute_stats, telemetry.wind_minute_stats_batch),
    ("wind_trailing_status", jobs.wind_trailing_status, telemetry.wind_trailing_status_batch),
    ("stream_alerts", jobs.stream_alerts, telemetry.stream_alerts_batch),
    ("sudden_drops", jobs.sudden_drops, telemetry.sudden_drops_batch),
]


@pytest.mark.parametrize("name,stream,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_with_restart(spark, sf0001, feed, tmp_path, name, stream, batch):
    work = str(tmp_path / "work")
    src = _feed_dir(tmp_path, feed, 2)
    stream(spark, src, work, "*.parquet", 1)
    src = _feed_dir(tmp_path, feed, 4)
    got = stream(spark, src, work, "*.parquet", 1)
    want = batch(spark, sf0001)
    assert_same_rows(got, want.columns, want.collect())


def test_ingest_counts_and_restart(spark, sf0001, feed, tmp_path):
    from pyspark.sql import functions as F
    from wattsight.sources.telemetry import hub_events, validity
    work = str(tmp_path / "work")
    jobs.telemetry_ingest(spark, _feed_dir(tmp_path, feed, 3), work, "*.parquet", 1)
    again = jobs.telemetry_ingest(spark, _feed_dir(tmp_path, feed, 4), work, "*.parquet", 1)
    raw = spark.read.parquet(os.path.join(sf0001, "device_events.parquet"))
    v = validity(raw)
    expected = {}
    for r in v.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count_if("valid").alias("ok")).collect():
        distinct = hub_events(raw, r["hub"]).count()
        expected[r["hub"]] = (r["n"], distinct, r["ok"] - distinct, r["n"] - r["ok"])
    got = {r["hub"]: (r["received"], r["valid_events"], r["redeliveries"], r["quarantined"]) for r in again.collect()}
    assert got == expected
    wind = spark.read.parquet(os.path.join(work, "events", "wind"))
    assert wind.count() == hub_events(raw, "wind").count()
    assert wind.select("body").distinct().count() == wind.count() if "body" in wind.columns else True


def test_replayed_batch_is_not_written_twice(spark, sf0001, feed, tmp_path):
    """Re-running the job on the same checkpoint and input adds nothing."""
    work = str(tmp_path / "work")
    src = _feed_dir(tmp_path, feed, 4)
    first = jobs.wind_minute_stats(spark, src, work, "*.parquet", 2).collect()
    second = jobs.wind_minute_stats(spark, src, work, "*.parquet", 2).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_drop_table_holds_late_drops(spark, sf0001, tmp_path):
    """Four batches in arrival order store the same drops as one batch, under the job's name."""
    from wattsight.sources.sinks import read_published
    feed = spark.read.parquet(f"{sf0001}/device_events.parquet")
    feed.repartitionByRange(4, "enqueued_at").write.parquet(f"{tmp_path}/device_events.parquet")
    whole = set(map(tuple, jobs.sudden_drops(spark, sf0001).collect()))
    jobs.sudden_drops(spark, str(tmp_path), max_files_per_trigger=1)
    assert whole and set(map(tuple, read_published(spark, "sudden_drops").collect())) == whole
