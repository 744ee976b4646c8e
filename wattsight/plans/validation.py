"""Completed load series: short gaps estimated, energy per day, and maintenance measured against its announcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.times import bin_start, parse_timestamp
from wattsight.operators.intervals import flag_in_intervals, interval_pairs
from wattsight.operators.quality import valid_reading
from wattsight.operators.timeseries import with_short_gaps_filled
from wattsight.sources.sinks import publish
from wattsight.sources.tables import Tables

QUARTER_SECONDS = 900
LONGEST_GAP_SECONDS = 3600


def measured_quarters(site_loads: DataFrame) -> DataFrame:
    """Mean valid load per site, sensor and quarter hour, from different readings only."""
    c = F.col("consumption_mw")
    rows = (site_loads.filter(valid_reading(c, 0.0, 10.0)).withColumn("slot_ts", bin_start(parse_timestamp("reading_time"), 15))
            .filter("slot_ts IS NOT NULL").repartition("site_id", "sensor_id", "slot_ts").distinct())
    return rows.groupBy("site_id", "sensor_id", "slot_ts").agg(F.avg(c).alias("load_mw"))


def completed_series(site_loads: DataFrame) -> DataFrame:
    """Measured quarter hours, and those in gaps of less than one hour on the line between their neighbours."""
    return with_short_gaps_filled(measured_quarters(site_loads), ["site_id", "sensor_id"], "slot_ts", "load_mw",
                                  QUARTER_SECONDS, LONGEST_GAP_SECONDS)


def site_energy_frame(series: DataFrame) -> DataFrame:
    """Energy per site and day from a completed series, measured and estimated parts apart."""
    mwh = F.col("load_mw") / 4
    sensors = series.where("NOT estimated").groupBy("site_id").agg(F.count_distinct("sensor_id").alias("sensors"))
    daily = series.groupBy("site_id", F.to_date("slot_ts").alias("date")).agg(
        F.sum(F.when(F.col("estimated"), 0.0).otherwise(mwh)).alias("measured_mwh"),
        F.sum(F.when(F.col("estimated"), mwh).otherwise(0.0)).alias("estimated_mwh"), F.count(F.lit(1)).alias("slots"))
    return daily.join(sensors, "site_id").select(
        "site_id", "date", "measured_mwh", "estimated_mwh", (F.col("measured_mwh") + F.col("estimated_mwh")).alias("energy_mwh"),
        (F.col("slots") / (F.col("sensors") * 96.0) * 100).alias("completeness_pct"))


def validated_site_energy(spark: SparkSession, base: str) -> DataFrame:
    """Daily energy per site with its measured and estimated part; writes the completed series and the energy table."""
    series = publish(completed_series(Tables(spark, base).site_loads), "completed_site_loads")
    return publish(site_energy_frame(series), "validated_site_energy")


def maintenance_verification_frame(windows: DataFrame, loads: DataFrame) -> DataFrame:
    """Load reduction of each completed window against the sensors' normal load at that weekday and time."""
    moment = [F.weekday("slot_ts").alias("weekday"), (F.unix_seconds("slot_ts") % 86400).alias("time")]
    loads = loads.select("site_id", "sensor_id", "slot_ts", "load_mw", *moment)
    held = windows.where("status <> 'cancelled'")
    outside = flag_in_intervals(loads, held, ["site_id"], "slot_ts", "in_window", "start_time", "end_time").where("NOT in_window")
    normal = outside.groupBy("site_id", "sensor_id", "weekday", "time").agg(F.avg("load_mw").alias("normal_mw"))
    completed = windows.where("status = 'completed'").select("window_id", "site_id", "impact_pct", "start_time", "end_time")
    inside = interval_pairs(loads, completed, ["site_id"], "slot_ts", "start_time", "end_time")
    compared = inside.join(normal, ["site_id", "sensor_id", "weekday", "time"]).groupBy("window_id").agg(
        F.count(F.lit(1)).alias("compared_slots"), F.sum(F.col("load_mw") / 4).alias("actual_mwh"),
        F.sum(F.col("normal_mw") / 4).alias("normal_mwh"))
    reduction = (1 - F.try_divide("actual_mwh", F.nullif("normal_mwh", F.lit(0.0)))) * 100
    return (completed.join(compared, "window_id", "left").withColumn("reduction_pct", reduction)
            .select("window_id", "site_id", "impact_pct", F.coalesce("compared_slots", F.lit(0)).cast("long").alias("compared_slots"),
                    "actual_mwh", "normal_mwh", "reduction_pct", (F.col("reduction_pct") - F.col("impact_pct")).alias("deviation_pct")))


def maintenance_verification(spark: SparkSession, base: str) -> DataFrame:
    """Each completed maintenance window: the load reduction measured on site against the one announced."""
    t = Tables(spark, base)
    return maintenance_verification_frame(t.maintenance_windows, measured_quarters(t.site_loads))
