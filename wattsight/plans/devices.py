"""Device register, roll call of the feeds and faults that return after a repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.times import bin_start
from wattsight.sources.sinks import materialize, publish
from wattsight.sources.tables import Tables
from wattsight.sources.telemetry import HUB_SCHEMAS, anomaly_set, hub_events


def device_register_frame(specs: DataFrame) -> DataFrame:
    """One row per device; each value comes from the latest entry in which it is usable."""
    power = F.when(F.col("unit") == "MW", F.col("rated_power") * 1000).otherwise(F.col("rated_power"))
    text = F.regexp_replace("commissioned_on", r"^\s+|\s+$", "")
    day = (F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
           .when(text.rlike(r"^\d\d/\d\d/\d{4}$"), F.try_to_timestamp(text, F.lit("dd/MM/yyyy")))).cast("date")
    entries = specs.select("device_id", "hub", "recorded_at", power.alias("power"), day.alias("day"))

    def latest(value: str, usable: F.Column) -> F.Column:
        return F.max(F.when(usable, F.struct("recorded_at", value)))[value]

    return entries.groupBy("device_id").agg(
        F.min(F.struct((-F.unix_micros("recorded_at")).alias("age"), "hub"))["hub"].alias("hub"),
        latest("power", (F.col("power") > 0) & ~F.isnan("power")).alias("rated_power_kw"),
        latest("day", F.col("day").isNotNull()).alias("commissioned_on"))


def device_register(spark: SparkSession, base: str) -> DataFrame:
    """Rated power and commissioning date of each device; replaces the register table."""
    return publish(device_register_frame(Tables(spark, base).device_specs), "device_register")


def labelled_events(raw: DataFrame, hubs: tuple[str, ...] = tuple(HUB_SCHEMAS)) -> DataFrame:
    """Events of several hubs with their anomaly label, NULL where there is none."""
    def of(hub: str) -> DataFrame:
        label = F.when(anomaly_set(), F.col("Anomaly")) if "Anomaly" in HUB_SCHEMAS[hub].names else F.lit(None).cast("string")
        return hub_events(raw, hub).select(F.lit(hub).alias("hub"), "device_id", "event_ts", label.alias("anomaly"))
    return reduce(DataFrame.unionByName, [of(hub) for hub in hubs])


def feed_roll_call_frame(events: DataFrame, minutes: int = 10) -> DataFrame:
    """Devices heard and missing per hub and window, over every window in which any hub was heard."""
    heard = materialize(
        events.groupBy("hub", bin_start("event_ts", minutes).alias("window_start"), "device_id").agg(
            F.count(F.lit(1)).alias("messages"), F.max("event_ts").alias("last_message"),
            F.collect_set("anomaly").alias("anomalies")), "devices_heard")
    roster = heard.groupBy("hub").agg(F.collect_set("device_id").alias("roster"))
    slots = heard.select("window_start").distinct().select(
        "window_start", F.explode(F.array(*[F.lit(hub) for hub in HUB_SCHEMAS])).alias("hub")).join(roster, "hub")
    found = heard.groupBy("hub", "window_start").agg(
        F.sum("messages").alias("messages"), F.collect_set("device_id").alias("devices"),
        F.flatten(F.collect_set("anomalies")).alias("anomalies"), F.max("last_message").alias("last_message"))
    none = F.array().cast("array<string>")
    devices = F.coalesce("devices", none)
    return slots.join(found, ["hub", "window_start"], "left").select(
        "hub", "window_start", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.size(devices).cast("long").alias("active_devices"),
        F.array_sort(F.array_except("roster", devices)).alias("missing_devices"),
        F.array_sort(F.array_distinct(F.coalesce("anomalies", none))).alias("anomaly_types"), "last_message")


def feed_roll_call(spark: SparkSession, base: str) -> DataFrame:
    """Roll call per hub and ten minutes, to confirm that all devices are back after an outage."""
    return feed_roll_call_frame(labelled_events(Tables(spark, base).device_events))


def recurring_faults_frame(past_alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Resolved alerts whose anomaly the same device showed again after the latest repair."""
    repaired = (past_alerts.where("resolved_at IS NOT NULL AND resolution IS NOT NULL").dropDuplicates(["alert_id"])
                .groupBy("device_id", "alert_type").agg(
                    F.count(F.lit(1)).alias("resolved_alerts"),
                    F.max(F.struct("resolved_at", "alert_id", "resolution")).alias("_last")))
    again = events.where("anomaly IS NOT NULL").select("device_id", F.col("anomaly").alias("alert_type"), "event_ts")
    return (again.join(repaired, ["device_id", "alert_type"]).where(F.col("event_ts") > F.col("_last.resolved_at"))
            .groupBy("device_id", "alert_type", "resolved_alerts", F.col("_last.resolved_at").alias("last_resolved_at"),
                     F.col("_last.resolution").alias("last_resolution"))
            .agg(F.count(F.lit(1)).alias("recurrences"), F.min("event_ts").alias("back_since")))


def recurring_faults(spark: SparkSession, base: str) -> DataFrame:
    """Faults that came back, with the repair that didn't last."""
    t = Tables(spark, base)
    return recurring_faults_frame(t.past_alerts, labelled_events(t.device_events, ("solar", "biogas")))
