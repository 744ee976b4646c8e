"""Reading-level jobs on raw site loads: calendar, gap filling, limit breaches, register
filter and landed-file ingestion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattsight.functions.rules import first_match
from wattsight.functions.times import parse_timestamp
from wattsight.operators.joins import attach_scalars, keep_matching
from wattsight.operators.quality import row_copies, valid_reading
from wattsight.operators.timeseries import time_frame
from wattsight.session import job_dir
from wattsight.sources.sinks import publish
from wattsight.sources.tables import Tables

# Allowed voltage band of a low-voltage reading, both ends allowed.
VOLTAGE_MIN_V = 207.0
VOLTAGE_MAX_V = 253.0
SLOT_SECONDS = 15 * 60


def calendar_frame(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, weeks starting on Sunday.

    ``week_of_year`` is 1 + floor((day_of_year - 1 + d0) / 7) where d0 is the weekday
    (0 = Sunday) of 1 January, so week 1 always holds 1 January.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    jan1 = F.make_date(F.year("date"), F.lit(1), F.lit(1))
    d0 = F.dayofweek(jan1) - 1
    return days.select(
        "date", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        F.dayofweek("date").cast("int").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("weekday_name"),
        (F.floor((F.dayofyear("date") - 1 + d0) / 7) + 1).cast("int").alias("week_of_year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"))


def calendar_dimension(spark: SparkSession, base: str, start: str = "2025-01-01",
                       end: str = "2025-03-31") -> DataFrame:
    """Day calendar of the reporting span; fails if a reading day lies outside it."""
    cal = calendar_frame(spark, start, end)
    days = (Tables(spark, base).site_loads
            .select(F.to_date(parse_timestamp("reading_time")).alias("date"))
            .filter(F.col("date").isNotNull()).distinct())
    missing = days.join(cal.select("date"), "date", "left_anti").limit(5).collect()
    if missing:
        raise ValueError(f"reading days outside the calendar span: {[r['date'] for r in missing]}")
    return cal


def gap_fill_frame(site_loads: DataFrame) -> DataFrame:
    """Quarter-hour slots per sensor; an isolated slot without a valid reading takes the
    mean of the valid slots exactly 15 minutes before and after.

    Raw readings are shuffled once, by sensor and slot, which serves the removal of copies and
    the grouping. The neighbour frames then run over a sensor's slots, one short row each.
    """
    rows = (site_loads.withColumn("reading_ts", parse_timestamp("reading_time"))
            .filter(F.col("reading_ts").isNotNull()).repartition("sensor_id", "reading_ts").distinct())
    c = F.col("consumption_mw")
    slots = rows.groupBy("sensor_id", "reading_ts").agg(
        F.max("site_id").alias("site_id"),
        F.avg(F.when(valid_reading(c, 0.0, 10.0), c)).alias("own_mw"))
    prev = F.first("own_mw").over(time_frame("sensor_id", "reading_ts", -SLOT_SECONDS, -SLOT_SECONDS))
    nxt = F.first("own_mw").over(time_frame("sensor_id", "reading_ts", SLOT_SECONDS, SLOT_SECONDS))
    s = slots.select("*", prev.alias("_p"), nxt.alias("_n"))
    fill = F.col("own_mw").isNull() & F.col("_p").isNotNull() & F.col("_n").isNotNull()
    return s.select("sensor_id", "site_id", "reading_ts",
                    F.when(fill, (F.col("_p") + F.col("_n")) / 2).otherwise(F.col("own_mw")).alias("value_mw"),
                    fill.alias("filled"))


def gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Readings on their quarter-hour slots with isolated invalid readings filled."""
    return gap_fill_frame(Tables(spark, base).site_loads)


def threshold_breaches_frame(site_loads: DataFrame, sites: DataFrame) -> DataFrame:
    rows = (row_copies(site_loads).withColumn("reading_ts", parse_timestamp("reading_time"))
            .filter(F.col("reading_ts").isNotNull())
            .join(sites.select("site_id", "capacity_mw"), "site_id", "left"))
    v = F.col("voltage_v")
    c = F.col("consumption_mw")
    breach = first_match([(v < VOLTAGE_MIN_V, "VOLTAGE_LOW"), (v > VOLTAGE_MAX_V, "VOLTAGE_HIGH"),
                          (valid_reading(c, 0.0, 10.0) & (c > F.col("capacity_mw")), "OVER_CAPACITY")], None)
    return (rows.withColumn("breach", breach).filter(F.col("breach").isNotNull())
            .select("sensor_id", "site_id", "reading_ts", "consumption_mw", "voltage_v", "capacity_mw", "breach"))


def threshold_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Readings outside the voltage band or above the site's capacity."""
    t = Tables(spark, base)
    return threshold_breaches_frame(t.site_loads, t.sites)


def registered_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw readings of registered sites, unchanged; a semi join never multiplies rows."""
    t = Tables(spark, base)
    return keep_matching(t.site_loads, t.sites, ["site_id"]).select(*t.site_loads.columns)


# --------------------------------------------------------------------------- landed files

def ingest_landed(landed: DataFrame, bronze_dir: str, ledger_dir: str, file_col: str = "source_file") -> int:
    """Append every landed file not yet in the ledger to the bronze table, exactly once.

    Protocol: the pending files (landed minus ledger) form one batch whose id is derived
    from the set of their names (count and a sum of 64-bit name hashes, computed on the
    executors). The rows are written to ``bronze/batch=<id>`` in overwrite mode, so a
    retried batch replaces its own earlier attempt, and only then are the file names
    appended to the ledger with that batch id. Readers see bronze through the ledger, so a
    batch written but not yet recorded is invisible and a rerun after a stop rewrites it.
    Returns the number of files loaded.
    """
    spark = landed.sparkSession
    pending = landed
    if path_exists(spark, ledger_dir):
        done = spark.read.parquet(ledger_dir).select(file_col)
        pending = landed.join(done, file_col, "left_anti")
    names = pending.select(file_col).distinct()
    ident = names.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.xxhash64(file_col).cast("decimal(38,0)")).alias("h")).collect()[0]
    if not ident["n"]:
        return 0
    batch = f"{int(ident['h']) % (1 << 64):016x}-{int(ident['n'])}"
    pending.write.mode("overwrite").parquet(f"{bronze_dir}/batch={batch}")
    # One file, so that the batch is recorded whole or not at all.
    names.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(ledger_dir)
    return int(ident["n"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_bronze(spark: SparkSession, bronze_dir: str, ledger_dir: str, schema: StructType) -> DataFrame:
    """Committed bronze rows: batches recorded in the ledger."""
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], schema)
    batches = spark.read.parquet(ledger_dir).select("batch").distinct()
    full = StructType(list(schema.fields)).add("batch", "string")
    data = spark.read.schema(full).parquet(bronze_dir)
    return data.join(batches, "batch", "left_semi").drop("batch")


def landing_audit(bronze: DataFrame) -> DataFrame:
    """One row per file: sensor, file date, rows, arrival and whether it arrived late."""
    g = bronze.groupBy("source_file").agg(
        F.max("sensor_id").alias("sensor_id"), F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("arrived_at"))
    file_date = F.try_to_date(F.regexp_extract("source_file", r"(\d{8})\.csv$", 1), "yyyyMMdd")
    g = g.withColumn("file_date", file_date)
    deadline = F.to_timestamp(F.date_add("file_date", 2))
    return g.select("source_file", "sensor_id", "file_date", F.col("rows").cast("bigint"), "arrived_at",
                    (F.col("arrived_at") > deadline).alias("late"))


def landing_ingest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Load each landed consumption file once into bronze; report rows, arrival, lateness.

    The bronze table and the ledger of loaded files are kept, so the next call loads only new files.
    """
    landed = Tables(spark, base).site_loads
    work = work or job_dir(spark, "landing", base)
    bronze_dir, ledger_dir = os.path.join(work, "bronze"), os.path.join(work, "ledger")
    ingest_landed(landed, bronze_dir, ledger_dir)
    bronze = read_bronze(spark, bronze_dir, ledger_dir, landed.schema)
    return publish(landing_audit(bronze), "landing_audit")


def landing_completeness_frame(files: DataFrame) -> DataFrame:
    """Per day, sensors whose file came in time, late or not at all, from an audit of landed files.

    Every sensor that ever delivered is expected on every day between the first and the last file.
    """
    span = files.agg(F.min("file_date").alias("first"), F.max("file_date").alias("last"))
    days = attach_scalars(files.select("sensor_id").distinct(), span)
    expected = days.select("sensor_id", F.explode(F.sequence("first", "last")).alias("file_date"))
    landed = files.groupBy("sensor_id", "file_date").agg(F.min("late").alias("late"))
    state = expected.join(landed, ["sensor_id", "file_date"], "left")
    daily = state.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("late"),
        F.count_if(F.col("late").isNull()).alias("missing"),
        F.array_sort(F.collect_list(F.when(F.coalesce("late", F.lit(True)), F.col("sensor_id")))).alias("overdue_sensors"))
    return daily.select("file_date", "expected", "on_time", "late", "missing", (F.col("on_time") / F.col("expected") * 100).alias("completeness_pct"),
                        F.when(F.col("on_time") == F.col("expected"), "OK").otherwise("INCOMPLETE").alias("status"), "overdue_sensors")


def landing_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Whether every sensor's file has landed in time, per day; writes the completeness table."""
    return publish(landing_completeness_frame(landing_audit(Tables(spark, base).site_loads)), "landing_completeness")
