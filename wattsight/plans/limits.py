"""Device limits kept as a table, and the time each device spent outside them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.operators.limits import with_excess
from wattsight.sources.sinks import is_published, publish, read_published
from wattsight.sources.tables import Tables
from wattsight.sources.telemetry import hub_events

# The limits to start with: hub, measure, lowest and highest allowed value, None for no check.
LIMITS = [("wind", "GeneratorTempC", None, 95.0), ("wind", "VibrationMmS", None, 8.0), ("solar", "PanelTempC", None, 75.0),
          ("biogas", "DigesteurTempC", 35.0, 42.0), ("biogas", "pH", 6.5, 7.8), ("biogas", "H2SPpm", None, 500.0), ("biogas", "MethanePct", 50.0, None)]
LIMIT_SCHEMA = "hub string, measure string, low double, high double"


def device_limits(spark: SparkSession) -> DataFrame:
    """The table of limits. Publish another version under this name to change, add or drop checks."""
    if not is_published(spark, "device_limits"):
        return publish(spark.createDataFrame(LIMITS, LIMIT_SCHEMA), "device_limits")
    return read_published(spark, "device_limits")


def limited_readings(raw: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings of every measure named in ``limits``, one row each: ``hub, device_id, measure, event_ts, value``."""
    measures: dict[str, list[str]] = {}
    for hub, measure in limits.select("hub", "measure").distinct().collect():
        measures.setdefault(hub, []).append(measure)

    def of(hub: str) -> DataFrame:
        named = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in sorted(measures[hub])]))
        return hub_events(raw, hub).select(F.lit(hub).alias("hub"), "device_id", "event_ts", named.alias("r")).select("hub", "device_id", "event_ts", "r.*")

    return reduce(DataFrame.unionByName, [of(hub) for hub in sorted(measures)]).where("value IS NOT NULL")


def excursions_frame(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Unbroken runs of readings outside the limits, per device and measure.

    Readings of one time count once, outside if any is. A reading inside the limits ends a run.
    """
    series = ["hub", "device_id", "measure"]
    points = with_excess(readings, limits, ["hub", "measure"], "value").groupBy(*series, "event_ts").agg(F.max("excess").alias("excess"))
    inside = F.count_if(F.col("excess").isNull()).over(Window.partitionBy(*series).orderBy("event_ts"))
    runs = points.withColumn("run", inside).where("excess IS NOT NULL").groupBy(*series, "run").agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count(F.lit(1)).alias("readings"), F.max("excess").alias("max_excess"))
    return runs.drop("run")


def limit_excursions(spark: SparkSession, base: str) -> DataFrame:
    """How long and how far each device stayed outside its limits."""
    limits = device_limits(spark)
    return excursions_frame(limited_readings(Tables(spark, base).device_events, limits), limits)
