"""Restartable Structured Streaming jobs over the raw hub feed.

One stream reads the feed. It parses each body once, sets invalid ones aside, drops events whose body an
earlier batch delivered, and writes one event table per hub. The other jobs read these tables as
streams, each with a checkpoint of its own, so the feed is parsed and stored once however many
jobs follow it:

* window statistics store mergeable partial states per batch and merge them on read (see
  :mod:`wattsight.streaming.windows`), so late events simply update their windows;
* drops and outages keep each device's state in Spark's state store (see
  :mod:`wattsight.streaming.device_state`).

Every write of batch ``n`` goes to ``.../batch_id=<n>`` and replaces any earlier attempt of that batch, so a
replay after a crash (Spark re-runs the last uncommitted batch id from its checkpoint) loses nothing and
writes nothing twice. The event tables are followed only once the feed's stream has committed them.
All state lies in one folder per feed, found again on the next call, which then reads only new files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.times import bin_start
from wattsight.plans.devices import device_register_frame
from wattsight.plans.readings import path_exists
from wattsight.session import job_dir
from wattsight.sources.sinks import publish, write_table
from wattsight.sources.tables import read_table
from wattsight.sources.telemetry import HUB_SCHEMAS, RAW_SCHEMA, delivered_events, parse_hub, validity
from wattsight.streaming import windows as W
from wattsight.streaming.device_state import outages_from_spans, paired_readings, silences


def read_feed(spark: SparkSession, source_dir: str, glob: str = "device_events.parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw hub feed as a stream of Parquet files (file name glob, declared schema)."""
    r = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, even of one name, makes the stream accept a single file as well as a folder of parts.
    pattern = glob if set(glob) & set("*?[") else f"{glob[:-1]}[{glob[-1]}]"
    return r.parquet(f"{source_dir.rstrip('/')}/{pattern}")


# How long a window stays open for late events before its alerts are raised.
ALERT_DELAY = "10 minutes"

# Events of all hubs as one table; a hub leaves the others' fields empty.
EVENT_FIELDS = {f.name: f.dataType.simpleString() for schema in HUB_SCHEMAS.values() for f in schema.fields}
EVENT_SCHEMA = ", ".join(["hub string", "device_id string", "event_ts timestamp", "clock timestamp", "clock_before timestamp",
                          *[f"{name} {kind}" for name, kind in EVENT_FIELDS.items()]])


# Declared, as a batch without events leaves no file to read it from.
SEEN_SCHEMA = f"{RAW_SCHEMA}, event_date date"


def read_events(spark: SparkSession, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The hubs' event tables, as written by ``run_ingest`` under ``work``, as one stream."""
    r = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(os.path.join(work, "events"))


def _write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    path = os.path.join(root, f"batch_id={batch_id}")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def new_events(valid: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """Valid rows of this batch whose ``(hub, body)`` no earlier batch delivered; each once.

    Records the batch's distinct bodies in ``seen_dir`` and returns them read back.
    """
    spark = valid.sparkSession
    distinct = valid.withColumn("event_date", F.to_date("event_ts")).dropDuplicates(["hub", "body"])
    if path_exists(spark, seen_dir):
        # Dates as literals, so that only their partitions are read.
        dates = [row[0] for row in distinct.select("event_date").distinct().collect()]
        prior = (spark.read.schema(f"{SEEN_SCHEMA}, batch_id long").parquet(seen_dir).filter((F.col("batch_id") < batch_id) & F.col("event_date").isin(dates))
                 .select("hub", "event_date", "body"))
        distinct = distinct.join(prior, ["hub", "event_date", "body"], "left_anti")
    path = _write_batch(distinct.select("hub", "partition_id", "seq", "enqueued_at", "body", "event_date"),
                        seen_dir, batch_id, ["event_date"])
    return spark.read.schema(SEEN_SCHEMA).parquet(path)


def _parse_all(raw_new: DataFrame, hubs) -> dict[str, DataFrame]:
    return {h: parse_hub(raw_new, h).filter("valid") for h in hubs}


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _valid_rows(df: DataFrame) -> DataFrame:
    return validity(df).filter("valid")


# --------------------------------------------------------------------------- ingestion

def run_ingest(spark: SparkSession, source_dir: str, work: str, glob: str = "device_events.parquet",
               max_files_per_trigger: int | None = None) -> None:
    """Per-hub event tables, quarantine and per-batch counts under ``work``.

    ``clock`` is the latest event time of all hubs up to and with an event's batch, ``clock_before`` that of
    the batches before.
    """
    counts = os.path.join(work, "_counts")

    def handle(df: DataFrame, batch_id: int) -> None:
        staged_path = _write_batch(validity(df).withColumn("ingested_at", F.current_timestamp()),
                                   os.path.join(work, "_staging"), batch_id)
        staged = spark.read.parquet(staged_path)
        _write_batch(staged.filter(~F.col("valid")).select("hub", "partition_id", "seq", "enqueued_at", "body", "ingested_at"),
                     os.path.join(work, "quarantine"), batch_id)
        fresh = new_events(staged.filter("valid"), batch_id, os.path.join(work, "_seen"))
        latest, before = staged.filter("valid").agg(F.max("event_ts")).first()[0], None
        if path_exists(spark, counts):
            before = spark.read.parquet(counts).filter(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        clocks = [F.lit(max((t for t in (latest, before) if t), default=None)).cast("timestamp").alias("clock"),
                  F.lit(before).cast("timestamp").alias("clock_before")]
        for hub, events in _parse_all(fresh, HUB_SCHEMAS).items():
            cols = [f.name for f in HUB_SCHEMAS[hub].fields]
            _write_batch(events.select("hub", "device_id", "event_ts", *clocks, *cols, "partition_id", "seq", "enqueued_at",
                                       F.current_timestamp().alias("ingested_at")),
                         os.path.join(work, "events", hub), batch_id)
        received = staged.groupBy("hub").agg(F.count(F.lit(1)).alias("received"), F.count_if("valid").alias("valid_rows"),
                                             F.max("event_ts").alias("latest"), F.count_if(~F.col("valid")).alias("quarantined"))
        kept = fresh.groupBy("hub").agg(F.count(F.lit(1)).alias("new_events"))
        _write_batch(received.join(kept, "hub", "left").fillna({"new_events": 0}), counts, batch_id)

    _run(read_feed(spark, source_dir, glob, max_files_per_trigger), os.path.join(work, "_checkpoint"), handle)


def ingest_summary(spark: SparkSession, work: str) -> DataFrame:
    c = spark.read.parquet(os.path.join(work, "_counts"))
    g = c.groupBy("hub").agg(F.sum("received").alias("received"), F.sum("new_events").alias("valid_events"),
                             F.sum("valid_rows").alias("_valid"), F.sum("quarantined").alias("quarantined"))
    return g.select("hub", F.col("received").cast("bigint"), F.col("valid_events").cast("bigint"),
                    (F.col("_valid") - F.col("valid_events")).cast("bigint").alias("redeliveries"),
                    F.col("quarantined").cast("bigint"))


# --------------------------------------------------------------------------- jobs that follow the event tables

def follow_partials(spark: SparkSession, work: str, name: str, build, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the partial states of job ``name`` up to date: ``build(events by hub)`` of each batch of new events."""
    partials = os.path.join(work, name, "partials")

    def handle(df: DataFrame, batch_id: int) -> None:
        _write_batch(build({hub: df.filter(F.col("hub") == hub) for hub in HUB_SCHEMAS}), partials, batch_id)

    _run(read_events(spark, work, max_files_per_trigger), os.path.join(work, name, "_checkpoint"), handle)
    return spark.read.parquet(partials).drop("batch_id")


def follow_wind_minutes(spark: SparkSession, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return W.wind_minute_merge(follow_partials(spark, work, "wind_minute_stats", lambda ev: W.wind_minute_partials(ev["wind"]), max_files_per_trigger))


def follow_wind_trailing(spark: SparkSession, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return W.wind_trailing_merge(follow_partials(spark, work, "wind_trailing_status", lambda ev: W.wind_trailing_partials(ev["wind"]), max_files_per_trigger))


def follow_alerts(spark: SparkSession, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return W.alert_merge(follow_partials(spark, work, "stream_alerts", lambda ev: W.alert_partials(ev["wind"], ev["solar"], ev["biogas"]), max_files_per_trigger))


def follow_drops(spark: SparkSession, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sudden drops so far. A reading whose predecessor changed replaces what was stored of it."""
    found = os.path.join(work, "sudden_drops", "drops")

    def handle(df: DataFrame, batch_id: int) -> None:
        _write_batch(W.with_drop(df).filter("drop IS NOT NULL OR corrected"), found, batch_id)

    readings = W.drop_readings(read_events(spark, work, max_files_per_trigger))
    _run(paired_readings(readings), os.path.join(work, "sudden_drops", "_checkpoint"), handle)
    latest = spark.read.parquet(found).groupBy("hub", "device_id", "at", "value").agg(
        F.max_by(F.struct("previous_value", "drop"), "batch_id").alias("last"))
    return latest.filter("last.drop IS NOT NULL").select(
        "hub", "device_id", F.timestamp_micros("at").alias("event_ts"), "last.previous_value", "value", "last.drop")


def follow_outages(spark: SparkSession, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Outages so far; the notices of silences and returns are in the table ``device_outages/notices``."""
    notices = os.path.join(work, "device_outages", "notices")
    events = read_events(spark, work, max_files_per_trigger)
    _run(silences(events), os.path.join(work, "device_outages", "_checkpoint"), lambda df, batch_id: _write_batch(df, notices, batch_id))
    spans = spark.read.parquet(notices).groupBy("hub", "device_id").agg(F.max_by(F.struct("firsts", "lasts"), "batch_id").alias("spans"))
    return outages_from_spans(spans.select("hub", "device_id", "spans.*"))


def follow_closed_alerts(spark: SparkSession, work: str, delay: str = ALERT_DELAY, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts of windows that have closed, each written once, when the watermark passes its window."""
    written = os.path.join(work, "closed_alerts", "alerts")

    def windows(hub: str, width: str, keys: list[str], value) -> DataFrame:
        events = read_events(spark, work, max_files_per_trigger).filter(F.col("hub") == hub).withWatermark("event_ts", delay)
        found = events.groupBy(F.window("event_ts", width).alias("w"), *keys).agg(value.alias("value"))
        return found.select("w.*", "value", *(keys or [F.lit(None).cast("string").alias("device_id")]))

    hot = windows("wind", "1 minute", ["device_id"], F.max("GeneratorTempC")).filter("value > 95").withColumn("rule", F.lit("TURBINE_OVERHEAT"))
    low = windows("solar", "2 minutes", [], F.sum("PowerOutputKW")).filter("value < 1000").withColumn("rule", F.lit("SOLAR_LOW_OUTPUT"))
    acid = windows("biogas", "2 minutes", ["device_id"], F.avg("pH")).filter("value < 6.5").withColumn("rule", F.lit("DIGESTER_ACID"))
    alerts = reduce(DataFrame.unionByName, [hot, low, acid])
    _run(alerts, os.path.join(work, "closed_alerts", "_checkpoint"), lambda df, batch_id: _write_batch(df, written, batch_id))
    return spark.read.parquet(written).select("rule", "device_id", F.col("start").alias("window_start"), F.col("end").alias("window_end"), "value")


def late_events(spark: SparkSession, work: str, delay: str = ALERT_DELAY) -> DataFrame:
    """Events per device and minute that came more than ``delay`` behind the feed, too late for alerts."""
    late = spark.read.schema(EVENT_SCHEMA).option("recursiveFileLookup", True).parquet(os.path.join(work, "events"))
    return (late.filter(F.col("event_ts") < F.col("clock_before") - F.expr(f"INTERVAL {delay}"))
            .groupBy("hub", "device_id", bin_start("event_ts", 1).alias("window_start")).agg(F.count(F.lit(1)).alias("events")))


def follow_utilization(spark: SparkSession, work: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live utilisation so far.

    The register is stored with the stream's state when a stream starts, so that a restart
    joins the same values.
    """
    stored = os.path.join(work, "live_utilization_by_age", "register")
    if not path_exists(spark, os.path.join(stored, "_SUCCESS")):
        write_table(device_register_frame(read_table(spark, base, "device_specs")), stored)
    register = spark.read.parquet(stored)
    return W.utilization_merge(follow_partials(spark, work, "live_utilization_by_age",
                                               lambda ev: W.utilization_partials(ev["solar"], ev["biogas"], register), max_files_per_trigger))


# --------------------------------------------------------------------------- entry points

def _ingested(spark: SparkSession, base: str, work: str | None, glob: str, max_files_per_trigger: int | None) -> str:
    """Bring the event tables of the feed under ``base`` up to date; returns their folder."""
    work = work or job_dir(spark, "telemetry", base)
    run_ingest(spark, base, work, glob, max_files_per_trigger)
    return work


def _stream_job(name: str, follow, purpose: str):
    """A job that reads the feed to its end and replaces the table ``name`` with the results so far."""
    def job(spark: SparkSession, base: str, work: str | None = None, glob: str = "device_events.parquet",
            max_files_per_trigger: int | None = None) -> DataFrame:
        return publish(follow(spark, _ingested(spark, base, work, glob, max_files_per_trigger), max_files_per_trigger), name)
    job.__name__, job.__doc__ = name, purpose
    return job


wind_minute_stats = _stream_job("wind_minute_stats", follow_wind_minutes,
                                "Per turbine and one-minute tumbling window: peak temperature and vibration, mean power, events.")
wind_trailing_status = _stream_job("wind_trailing_status", follow_wind_trailing,
                                   "Turbine health over trailing 30-minute windows on every 5-minute boundary.")
stream_alerts = _stream_job("stream_alerts", follow_alerts,
                            "Alert rows for hot turbines, weak total solar output and acid digesters per tumbling window.")
sudden_drops = _stream_job("sudden_drops", follow_drops,
                           "Sudden output drops on inverters and pH drops on digesters, against each device's previous reading.")
device_outages = _stream_job("device_outages", follow_outages,
                             "Devices that fell silent for more than ten minutes, with start, end and length of each outage.")


def closed_alerts(spark: SparkSession, base: str, work: str | None = None, glob: str = "device_events.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts to send: each is raised once, when its window has closed, and never taken back.

    Events that come too late for that are counted in the table ``late_events``. ``stream_alerts`` is the full
    account, which late events still correct.
    """
    work = _ingested(spark, base, work, glob, max_files_per_trigger)
    publish(late_events(spark, work), "late_events")
    return publish(follow_closed_alerts(spark, work, max_files_per_trigger=max_files_per_trigger), "closed_alerts")


def live_utilization_by_age(spark: SparkSession, base: str, work: str | None = None, glob: str = "device_events.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Live utilisation of solar and biogas devices by commissioning year; writes the window results."""
    work = _ingested(spark, base, work, glob, max_files_per_trigger)
    return publish(follow_utilization(spark, work, base, max_files_per_trigger), "live_utilization_by_age")


def telemetry_ingest(spark: SparkSession, base: str, work: str | None = None, glob: str = "device_events.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse, validate and de-duplicate the hub feed as a stream; per-hub counts."""
    return ingest_summary(spark, _ingested(spark, base, work, glob, max_files_per_trigger))


def reconciled_feeds(direct: DataFrame, processed: DataFrame) -> DataFrame:
    """Events and mean power per device and five minutes on two paths of one feed, and their differences.

    A device or window that only one path has keeps its row, with 0 events on the other.
    """
    def of(df: DataFrame, path: str) -> DataFrame:
        return df.groupBy("device_id", bin_start("event_ts", 5).alias("window_start")).agg(
            F.count(F.lit(1)).alias(f"{path}_events"), F.round(F.avg("PowerOutputKW"), 1).alias(f"{path}_avg_power_kw"))

    both = of(direct, "direct").join(of(processed, "processed"), ["device_id", "window_start"], "full")
    both = both.fillna(0, ["direct_events", "processed_events"])
    return both.select("device_id", "window_start", "direct_events", "processed_events", "direct_avg_power_kw", "processed_avg_power_kw",
                       (F.col("direct_events") - F.col("processed_events")).alias("event_diff"),
                       F.round(F.col("direct_avg_power_kw") - F.col("processed_avg_power_kw"), 1).alias("avg_power_diff_kw"))


def feed_reconciliation(spark: SparkSession, base: str, work: str | None = None, hub: str = "biogas") -> DataFrame:
    """The deliveries of a hub as they lie in the feed against the event table that ingestion made of them.

    Redeliveries show as differences, and so would events that one path lost.
    """
    work = _ingested(spark, base, work, "device_events.parquet", None)
    processed = spark.read.parquet(os.path.join(work, "events", hub))
    direct = delivered_events(read_table(spark, base, "device_events"), hub)
    return reconciled_feeds(direct, processed).select(F.lit(hub).alias("hub"), "*")


def telemetry_live_monitoring(spark: SparkSession, base: str, work: str | None = None,
                              glob: str = "device_events.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingestion, minute statistics, alerts and drop detection in one go: the feed is read once and the
    other jobs follow its event tables. One row per output table with its final row count."""
    work = _ingested(spark, base, work, glob, max_files_per_trigger)
    rows = [(1, "telemetry_ingest", ingest_summary(spark, work).count())]
    for name, follow in (("wind_minute_stats", follow_wind_minutes), ("stream_alerts", follow_alerts), ("sudden_drops", follow_drops)):
        rows.append((len(rows) + 1, name, publish(follow(spark, work, max_files_per_trigger), name).count()))
    return spark.createDataFrame(rows, "step int, table_name string, rows bigint")
