"""Demand response: when to curtail site load or charge / discharge batteries.

Hourly site context comes from the same cleaning and resampling as the consumption job,
but keeps only ``OK`` readings and has no upper bound on values. Price signals, baseline
anomalies and battery actions are rule chains over that hourly table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.rules import first_match, safe_ratio
from wattsight.operators.intervals import flag_intervals
from wattsight.operators.stats import most_frequent
from wattsight.plans.consumption import active_windows, clean_readings, hourly_prices, hourly_weather, site_hour_load
from wattsight.sources.sinks import materialize, publish
from wattsight.sources.tables import Tables
from wattsight.sources.telemetry import hub_events

CURTAIL_SHARE = 0.3


def hourly_site_context_frame(t: Tables) -> DataFrame:
    readings = clean_readings(t.site_loads, hi=None, statuses=("OK",))
    observed = F.avg("load_mw").over(Window.partitionBy("site_id"))
    hourly = site_hour_load(readings).select("site_id", "hour_ts", "load_mw", observed.alias("observed_mean_mw"))
    prices = hourly_prices(t.market_prices).select("hour_ts", F.col("price_avg").alias("price_avg_eur_mwh"),
                                                   F.col("price_max").alias("price_max_eur_mwh"))
    sites = t.sites.select("site_id", "site_type", "flexible", "capacity_mw", "baseline_mw",
                           "curtailment_price_eur_mwh", "region")
    df = hourly.join(prices, "hour_ts", "left").join(sites, "site_id", "left")
    weather = hourly_weather(t.weather_hourly).select("region", "hour_ts", "temperature_c", "wind_speed_ms", "cloud_cover_pct")
    df = df.join(weather, ["region", "hour_ts"], "left")
    df = flag_intervals(df, active_windows(t.maintenance_windows), "site_id", "hour_ts", "in_maintenance")
    return df.select("site_id", "hour_ts", "load_mw", "price_avg_eur_mwh", "price_max_eur_mwh", "temperature_c",
                     "wind_speed_ms", "cloud_cover_pct", "site_type", "flexible", "capacity_mw", "baseline_mw",
                     "curtailment_price_eur_mwh", "observed_mean_mw", "in_maintenance")


def price_signal(price: F.Column) -> F.Column:
    return first_match([(price >= 300, "VERY_HIGH"), (price >= 200, "HIGH")], "NORMAL")


def price_signals_frame(ctx: DataFrame) -> DataFrame:
    rows = ctx.filter(~F.col("in_maintenance"))
    sig = price_signal(F.col("price_avg_eur_mwh"))
    rows = rows.withColumn("price_signal", sig)
    flexible = F.coalesce(F.col("flexible"), F.lit(False))
    action = first_match([(flexible & (F.col("price_signal") == "VERY_HIGH"), "FULL_CURTAIL"),
                          (flexible & (F.col("price_signal") == "HIGH"), "PARTIAL_CURTAIL")], "NONE")
    rows = rows.withColumn("action", action)
    gain = F.when((F.col("action") != "NONE") & F.col("curtailment_price_eur_mwh").isNotNull(),
                  F.col("load_mw") * CURTAIL_SHARE * F.col("curtailment_price_eur_mwh")).otherwise(F.lit(0.0))
    return rows.select("site_id", "hour_ts", "load_mw", "price_avg_eur_mwh", "price_signal", "action", gain.alias("gain_eur"))


def baseline_anomalies_frame(ctx: DataFrame) -> DataFrame:
    ratio = safe_ratio(F.col("load_mw"), F.col("baseline_mw"))
    label = first_match([(ratio > 1.5, "HIGH"), (ratio < 0.5, "LOW")], "NORMAL")
    return ctx.select("site_id", "hour_ts", "load_mw", "baseline_mw", ratio.alias("ratio"), label.alias("label"))


def battery_dispatch_frame(t: Tables) -> DataFrame:
    b = hub_events(t.device_events, "battery").withColumn("hour_ts", F.date_trunc("hour", "event_ts"))
    site = most_frequent(b, ["device_id", "hour_ts"], "SiteId", "site_id")
    g = b.groupBy("device_id", "hour_ts").agg(F.avg("SocPct").alias("soc_avg_pct"), F.avg("PowerMW").alias("power_avg_mw"))
    g = g.join(site, ["device_id", "hour_ts"], "left")
    prices = hourly_prices(t.market_prices).select("hour_ts", F.col("price_avg").alias("price_avg_eur_mwh"))
    g = g.join(prices, "hour_ts", "left").withColumn("price_signal", price_signal(F.col("price_avg_eur_mwh")))
    soc = F.col("soc_avg_pct")
    sig = F.col("price_signal")
    action = first_match([(soc < 20, "CHARGE"), (soc > 90, "DISCHARGE"), ((sig == "VERY_HIGH") & (soc > 40), "DISCHARGE"),
                          ((sig == "NORMAL") & (soc < 80), "CHARGE")], "HOLD")
    g = g.withColumn("action", action)
    gain = F.when((F.col("action") == "DISCHARGE") & F.col("power_avg_mw").isNotNull() & F.col("price_avg_eur_mwh").isNotNull(),
                  F.abs("power_avg_mw") * F.col("price_avg_eur_mwh")).otherwise(F.lit(0.0))
    return g.select(F.col("device_id").alias("battery_id"), "hour_ts", "site_id", "soc_avg_pct", "power_avg_mw",
                    "price_avg_eur_mwh", "price_signal", "action", gain.alias("gain_eur"))


def dr_alerts_frame(signals: DataFrame, anomalies: DataFrame) -> DataFrame:
    j = signals.select("site_id", "hour_ts", "price_signal", "action").join(
        anomalies.select("site_id", "hour_ts", "label"), ["site_id", "hour_ts"], "inner")
    return j.filter((F.col("price_signal") != "NORMAL") | (F.col("label") != "NORMAL")).select(
        "site_id", "hour_ts", "price_signal", "label", "action")


def signal_summary_frame(signals: DataFrame) -> DataFrame:
    return (signals.filter(F.col("action") != "NONE").groupBy("price_signal")
            .agg(F.count(F.lit(1)).cast("bigint").alias("periods"), F.sum("gain_eur").alias("gain_eur")))


def battery_summary_frame(dispatch: DataFrame) -> DataFrame:
    return dispatch.groupBy("action").agg(F.count(F.lit(1)).cast("bigint").alias("periods"),
                                          F.round(F.avg("soc_avg_pct"), 1).alias("soc_avg_pct"),
                                          F.round(F.sum("gain_eur"), 0).alias("gain_eur"))


# ---------------------------------------------------------------------------------------

def hourly_site_context(spark: SparkSession, base: str) -> DataFrame:
    """Hourly site load with prices, weather, site terms and the maintenance flag."""
    return hourly_site_context_frame(Tables(spark, base))


def price_signals(spark: SparkSession, base: str) -> DataFrame:
    """Price signal, curtailment action and gross gain per site hour outside maintenance."""
    return price_signals_frame(hourly_site_context_frame(Tables(spark, base)))


def baseline_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Site hours far above or below the registered baseline."""
    return baseline_anomalies_frame(hourly_site_context_frame(Tables(spark, base)))


def battery_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Charge / discharge recommendation per battery and hour."""
    return battery_dispatch_frame(Tables(spark, base))


def demand_response_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Site hours whose price signal or load is not normal; replaces the alert table."""
    ctx = materialize(hourly_site_context_frame(Tables(spark, base)), "hourly_site_context")
    return publish(dr_alerts_frame(price_signals_frame(ctx), baseline_anomalies_frame(ctx)), "demand_response_alerts")


def dr_signal_summary(spark: SparkSession, base: str) -> DataFrame:
    """Curtailment hours and total gain per price signal."""
    return signal_summary_frame(price_signals_frame(hourly_site_context_frame(Tables(spark, base))))


def battery_action_summary(spark: SparkSession, base: str) -> DataFrame:
    """Battery-hours, mean state of charge and discharge gain per action."""
    return battery_summary_frame(battery_dispatch_frame(Tables(spark, base)))


def demand_response_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh every demand-response table in order; one audit row per table written.

    Each table replaces its previous version (overwrite), later steps read the stored
    tables, so a second run gives the same tables and the same audit.
    """
    t = Tables(spark, base)
    audit = []

    def step(name, df):
        stored = publish(df, name)
        audit.append((len(audit) + 1, name, stored.count()))
        return stored

    ctx = step("hourly_site_context", hourly_site_context_frame(t))
    sig = step("price_signals", price_signals_frame(ctx))
    ano = step("baseline_anomalies", baseline_anomalies_frame(ctx))
    disp = step("battery_dispatch", battery_dispatch_frame(t))
    step("demand_response_alerts", dr_alerts_frame(sig, ano))
    step("dr_signal_summary", signal_summary_frame(sig))
    step("battery_action_summary", battery_summary_frame(disp))
    out = spark.createDataFrame(audit, "step int, table_name string, rows bigint")
    return publish(out, "demand_response_audit")
