"""Gold reports of the consumption job, built on the enriched hourly silver table.

Every report is an aggregate of hourly rows (one per site and hour), so after the silver
stage no plan touches raw readings again. Reports that need the load forecast join the
model's predictions on ``(site_id, hour_ts)``; predictions are one row per key, so the
join never changes a row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.rules import first_match, safe_ratio
from wattsight.plans.consumption import silver_enriched_frame, silver_hourly_frame
from wattsight.sources.sinks import materialize, publish
from wattsight.sources.tables import Tables

CURTAIL_SHARE = 0.3
MONTHS_PER_YEAR = 12


# --------------------------------------------------------------------------- building blocks

def enriched_with_forecast(t: Tables) -> DataFrame:
    """Enriched silver rows with ``forecast_mw`` (NULL where the model has no prediction)."""
    from wattsight.plans.forecast import fit_and_score, usable_rows, LABEL, FEATURES
    enriched = materialize(silver_enriched_frame(t, with_prev_baseline=True), "silver_enriched")
    rows = usable_rows(enriched).select("site_id", "hour_ts", LABEL, *[c for c in FEATURES if c != LABEL])
    scored, _ = fit_and_score(rows)
    preds = scored.select("site_id", "hour_ts", "forecast_mw")
    return enriched.drop("baseline_prev_mw").join(preds, ["site_id", "hour_ts"], "left")


def daily_frame(enriched: DataFrame) -> DataFrame:
    """Per site and UTC date: energy, load, baseline, load factor, prices, weather, anomalies."""
    has_fc = "forecast_mw" in enriched.columns
    fc = F.col("forecast_mw") if has_fc else F.lit(None).cast("double")
    daily = enriched.groupBy("site_id", F.to_date("hour_ts").alias("date")).agg(
        F.sum("load_mw").alias("energy_mwh"), F.avg("load_mw").alias("avg_load_mw"),
        F.max("load_mw").alias("peak_load_mw"), F.avg("baseline_7d_mw").alias("avg_baseline_mw"),
        F.max("capacity_mw").alias("_cap"), F.avg("price_eur_mwh").alias("avg_price_eur_mwh"),
        F.max("max_price_eur_mwh").alias("peak_price_eur_mwh"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"), F.count(F.lit(1)).alias("hours"),
        F.avg(fc).alias("avg_forecast_mw"), F.avg(F.abs(F.col("load_mw") - fc)).alias("avg_abs_error_mw"))
    return daily.select(
        "site_id", "date", "energy_mwh", "avg_load_mw", "peak_load_mw", "avg_baseline_mw",
        safe_ratio(F.col("avg_load_mw"), F.col("_cap")).alias("load_factor"),
        "avg_price_eur_mwh", "peak_price_eur_mwh", "avg_temperature_c",
        F.col("anomalies").cast("bigint"), F.col("hours").cast("bigint"),
        "avg_forecast_mw", "avg_abs_error_mw")


def gold_daily_frame(t: Tables) -> DataFrame:
    return daily_frame(enriched_with_forecast(t))


def curtailment_frame(enriched: DataFrame, sites: DataFrame) -> DataFrame:
    """Hours where a flexible site could shed load, the price signal and the net gain."""
    rows = (enriched.filter(F.col("flexible") & (F.col("load_mw") > 0.5))
            .join(sites.select("site_id", "curtailment_price_eur_mwh"), "site_id", "left"))
    potential = F.col("load_mw") * CURTAIL_SHARE
    spread = F.col("price_eur_mwh") - F.col("curtailment_price_eur_mwh")
    gain = F.when(spread > 0, potential * spread).otherwise(F.lit(0.0))
    p = F.col("price_eur_mwh")
    signal = first_match([(p > 300, "MAX_CURTAIL"), (p > 200, "PARTIAL_CURTAIL"), (p < 50, "CONSUME")], "NORMAL")
    return rows.select("site_id", "hour_ts", "load_mw", "price_eur_mwh", "curtailment_price_eur_mwh",
                       potential.alias("potential_mw"), gain.alias("gain_eur"), signal.alias("signal"))


# --------------------------------------------------------------------------- silver reports

def top_consumers(spark: SparkSession, base: str) -> DataFrame:
    """Sites ranked by mean hourly load, overall and within their type."""
    e = silver_enriched_frame(Tables(spark, base))
    per = e.groupBy("site_id", "site_type").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("load_mw").alias("avg_load_mw"),
        F.avg("baseline_7d_mw").alias("avg_baseline_mw"), F.count_if("is_anomaly").alias("anomalies"))
    # One row per site: the ranking windows see the site register, not the readings.
    return per.select(
        "site_id", "site_type", F.col("hours").cast("bigint"), "avg_load_mw", "avg_baseline_mw",
        safe_ratio(F.col("avg_load_mw"), F.col("avg_baseline_mw")).alias("baseline_ratio"),
        F.col("anomalies").cast("bigint"),
        (F.col("anomalies") * 100.0 / F.col("hours")).alias("anomaly_rate_pct"),
        F.rank().over(Window.orderBy(F.desc("avg_load_mw"))).cast("int").alias("rank_overall"),
        F.rank().over(Window.partitionBy("site_type").orderBy(F.desc("avg_load_mw"))).cast("int").alias("rank_in_type"))


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Load statistics by site type, hour of day and weekend, with the gap to the type."""
    e = silver_enriched_frame(Tables(spark, base)).filter(F.col("site_type").isNotNull())
    g = e.groupBy("site_type", "hour_of_day", "is_weekend").agg(
        F.avg("load_mw").alias("avg_load_mw"), F.stddev_samp("load_mw").alias("stddev_load_mw"),
        F.min("load_mw").alias("min_load_mw"), F.max("load_mw").alias("max_load_mw"),
        F.count(F.lit(1)).alias("hours"))
    return g.select(
        "site_type", "hour_of_day", "is_weekend", "avg_load_mw", "stddev_load_mw", "min_load_mw",
        "max_load_mw", F.col("hours").cast("bigint"),
        safe_ratio(F.col("stddev_load_mw"), F.col("avg_load_mw")).alias("cv"),
        (F.col("avg_load_mw") - F.avg("avg_load_mw").over(Window.partitionBy("site_type"))).alias("delta_vs_type_mw"))


def maintenance_impact(spark: SparkSession, base: str) -> DataFrame:
    """Load in and out of maintenance against the baseline, with energy and loss."""
    e = silver_enriched_frame(Tables(spark, base))
    g = e.groupBy("site_id", "in_maintenance").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("load_mw").alias("avg_load_mw"),
        F.avg("baseline_7d_mw").alias("avg_baseline_mw"), F.sum("load_mw").alias("energy_mwh"))
    return g.select(
        "site_id", "in_maintenance", F.col("hours").cast("bigint"), "avg_load_mw", "avg_baseline_mw",
        (safe_ratio(F.col("avg_load_mw") - F.col("avg_baseline_mw"), F.col("avg_baseline_mw")) * 100).alias("deviation_pct"),
        "energy_mwh", ((F.col("avg_baseline_mw") - F.col("avg_load_mw")) * F.col("hours")).alias("loss_mwh"))


def weather_bands(spark: SparkSession, base: str) -> DataFrame:
    """Load and weather per site and temperature band, with the gap to the site's mean."""
    e = silver_enriched_frame(Tables(spark, base)).filter(F.col("temperature_c").isNotNull())
    t = F.col("temperature_c")
    band = first_match([(t < 5, "below_5"), (t < 10, "5_to_10"), (t < 15, "10_to_15"), (t < 20, "15_to_20")], "above_20")
    g = e.withColumn("band", band).groupBy("site_id", "band").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("load_mw").alias("avg_load_mw"),
        F.avg("temperature_c").alias("avg_temperature_c"), F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.avg("wind_speed_ms").alias("avg_wind_speed_ms"))
    return g.select("site_id", "band", F.col("hours").cast("bigint"), "avg_load_mw", "avg_temperature_c",
                    "avg_humidity_pct", "avg_wind_speed_ms",
                    (F.col("avg_load_mw") - F.avg("avg_load_mw").over(Window.partitionBy("site_id"))).alias("delta_vs_site_mw"))


def anomaly_context(spark: SparkSession, base: str) -> DataFrame:
    """Each hourly anomaly with its likely cause."""
    e = silver_enriched_frame(Tables(spark, base)).filter(F.col("is_anomaly"))
    b = F.col("baseline_7d_mw")
    cause = first_match([(F.col("in_maintenance"), "MAINTENANCE"), (F.col("is_weekend"), "WEEKEND"),
                         (F.col("load_mw") > 2 * b, "SPIKE"), (F.col("load_mw") < 0.5 * b, "DROP")], "UNKNOWN")
    return e.select("site_id", "hour_ts", "load_mw", "baseline_7d_mw", "z_score",
                    F.abs("z_score").alias("abs_z"), cause.alias("cause"))


def cyclic_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean and peak site load by hour of day over all sites, with the peak-hour rank."""
    t = Tables(spark, base)
    h = silver_hourly_frame(t.site_loads, t.market_prices)
    g = h.groupBy(F.hour("hour_ts").alias("hour_of_day")).agg(
        F.avg("load_mw").alias("avg_load_mw"), F.max("load_mw").alias("max_load_mw"),
        F.count(F.lit(1)).alias("rows"))
    # At most 24 rows reach the ranking window.
    return g.select(F.col("hour_of_day").cast("int"), "avg_load_mw", "max_load_mw", F.col("rows").cast("bigint"),
                    F.rank().over(Window.orderBy(F.desc("avg_load_mw"))).cast("int").alias("peak_rank"))


WEEKDAYS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def price_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Quarter-hour day-ahead prices above 200 per hour of day and weekday."""
    p = Tables(spark, base).market_prices.filter(F.col("market") == "DAY_AHEAD").distinct()
    high = p.filter(F.col("price_eur") > 200)
    g = high.groupBy(F.hour("price_ts").alias("hour_of_day")).agg(
        *[F.count_if(F.dayofweek("price_ts") == i + 1).alias(d) for i, d in enumerate(WEEKDAYS)])
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    out = hours.join(g, "hour_of_day", "left")
    cells = [F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d) for d in WEEKDAYS]
    out = out.select("hour_of_day", *cells)
    total = sum((F.col(d) for d in WEEKDAYS[1:]), F.col(WEEKDAYS[0]))
    return out.withColumn("total", total.cast("bigint"))


def slot_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Mean hourly load per site and hour of day over the whole span."""
    t = Tables(spark, base)
    h = silver_hourly_frame(t.site_loads, t.market_prices)
    return (h.groupBy("site_id", F.hour("hour_ts").cast("int").alias("hour_of_day"))
            .agg(F.avg("load_mw").alias("slot_baseline_mw"), F.count(F.lit(1)).cast("bigint").alias("hours")))


def exp_smooth(spark: SparkSession, base: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed hourly load per site."""
    from wattsight.operators.timeseries import exp_smooth as smooth
    t = Tables(spark, base)
    h = silver_hourly_frame(t.site_loads, t.market_prices)
    return smooth(h, "site_id", "hour_ts", "load_mw", alpha, "smoothed_mw")


def fleet_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Sites and capacity by region and type, with shares."""
    s = Tables(spark, base).sites
    g = s.groupBy("region", "site_type").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("capacity_mw").alias("capacity_mw"),
        F.count_if(F.col("flexible")).alias("flexible_sites"))
    # One row per (region, type): the share window sees a few rows.
    total = F.sum("sites").over(Window.partitionBy(F.lit(0)))
    return g.select("region", "site_type", F.col("sites").cast("bigint"),
                    F.round(F.col("sites") * 100.0 / total, 2).alias("share_pct"), "capacity_mw",
                    F.col("flexible_sites").cast("bigint"),
                    F.round(F.col("flexible_sites") * 100.0 / F.col("sites"), 2).alias("flexible_pct"))


def sigma_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Hourly site loads above the global mean plus three sample standard deviations."""
    from wattsight.operators.joins import attach_scalars
    t = Tables(spark, base)
    h = materialize(silver_hourly_frame(t.site_loads, t.market_prices), "silver_hourly")
    stats = h.agg(F.avg("load_mw").alias("mean_mw"), F.stddev_samp("load_mw").alias("stddev_mw"))
    h = attach_scalars(h, stats)
    return h.filter((F.col("load_mw") > F.col("mean_mw") + 3 * F.col("stddev_mw")) | (F.col("load_mw") < 0)) \
        .select("site_id", "hour_ts", "load_mw", "mean_mw", "stddev_mw")


# --------------------------------------------------------------------------- gold tables

def gold_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily per-site energy, load, baseline, forecast error, prices, weather, anomalies."""
    return publish(gold_daily_frame(Tables(spark, base)), "gold_daily")


def site_kpis_frame(daily: DataFrame, sites: DataFrame) -> DataFrame:
    g = daily.groupBy("site_id").agg(
        F.sum("energy_mwh").alias("total_mwh"), F.avg("avg_load_mw").alias("avg_daily_load_mw"),
        F.avg("load_factor").alias("avg_load_factor"),
        (F.sum("anomalies") * 100.0 / F.sum("hours")).alias("anomaly_rate_pct"),
        F.avg("avg_price_eur_mwh").alias("avg_price_eur_mwh"),
        F.count_distinct("date").alias("days"), F.avg("avg_abs_error_mw").alias("avg_error_mw"))
    g = g.join(sites.select("site_id", "region", "site_type"), "site_id", "left")
    return g.select("site_id", "region", "site_type", "total_mwh", "avg_daily_load_mw", "avg_load_factor",
                    F.col("anomaly_rate_pct").cast("double"), "avg_price_eur_mwh", F.col("days").cast("bigint"),
                    "avg_error_mw", (safe_ratio(F.col("avg_error_mw"), F.col("avg_daily_load_mw")) * 100).alias("error_pct"))


def site_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per-site headline figures over the span."""
    t = Tables(spark, base)
    return publish(site_kpis_frame(gold_daily_frame(t), t.sites), "site_kpis")


def gold_by_type_frame(enriched: DataFrame) -> DataFrame:
    e = enriched.filter(F.col("site_type").isNotNull()).withColumn("date", F.to_date("hour_ts"))
    per_site = e.groupBy("date", "site_type", "site_id").agg(
        F.sum("load_mw").alias("_load"), F.max("capacity_mw").alias("_cap"),
        F.sum("capacity_mw").alias("_cap_rows"), F.sum("price_eur_mwh").alias("_psum"),
        F.count("price_eur_mwh").alias("_pn"))
    g = per_site.groupBy("date", "site_type").agg(
        F.sum("_load").alias("energy_mwh"), F.sum("_cap").alias("capacity_sum_mw"),
        F.sum("_cap_rows").alias("_cap_rows"), F.try_divide(F.sum("_psum"), F.sum("_pn")).alias("avg_price_eur_mwh"),
        F.count(F.lit(1)).alias("sites"))
    return g.select("date", "site_type", "energy_mwh", "capacity_sum_mw",
                    safe_ratio(F.col("energy_mwh"), F.col("_cap_rows")).alias("load_factor"),
                    "avg_price_eur_mwh",
                    F.col("sites").cast("bigint"))


def gold_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Daily energy, capacity, load factor, price and sites per site type."""
    return publish(gold_by_type_frame(silver_enriched_frame(Tables(spark, base))), "gold_by_type")


def curtailment_opportunities(spark: SparkSession, base: str) -> DataFrame:
    """Flexible-site hours that could be curtailed, with signal and net gain."""
    t = Tables(spark, base)
    return publish(curtailment_frame(silver_enriched_frame(t), t.sites), "curtailment_opportunities")


def curtailment_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Sites ranked by total curtailment gain with the cumulative gain (a waterfall)."""
    t = Tables(spark, base)
    c = curtailment_frame(silver_enriched_frame(t), t.sites)
    per = c.groupBy("site_id").agg(F.sum("gain_eur").alias("total_gain_eur"))
    # One row per site (the site register) reaches the ordering window.
    w = Window.orderBy(F.desc("total_gain_eur"), "site_id")
    return per.select("site_id", "total_gain_eur", F.row_number().over(w).cast("int").alias("position"),
                      F.sum("total_gain_eur").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_gain_eur"))


def gold_monthly_frame(daily: DataFrame) -> DataFrame:
    g = daily.groupBy("site_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("energy_mwh").alias("energy_mwh"), F.avg("load_factor").alias("avg_load_factor"),
        F.avg("avg_price_eur_mwh").alias("avg_price_eur_mwh"), F.sum("anomalies").alias("anomalies"),
        F.count(F.lit(1)).alias("days"))
    return g.select("site_id", F.col("year").cast("int"), F.col("month").cast("int"), "energy_mwh",
                    "avg_load_factor", "avg_price_eur_mwh", F.col("anomalies").cast("bigint"), F.col("days").cast("bigint"))


def gold_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per site and month: energy, mean load factor, mean price and anomalies."""
    return publish(gold_monthly_frame(gold_daily_frame(Tables(spark, base))), "gold_monthly")


def active_alerts_frame(ef: DataFrame) -> DataFrame:
    abs_err = F.abs(F.col("load_mw") - F.col("forecast_mw"))
    e = ef.withColumn("abs_error_mw", abs_err)
    anomaly = F.col("is_anomaly")
    spike = F.col("price_eur_mwh") > 300
    err = F.col("abs_error_mw") > 1.0
    rows = e.filter(anomaly | spike | err)
    kind = first_match([(anomaly, "ANOMALY"), (spike, "PRICE_SPIKE")], "FORECAST_ERROR")
    sev = first_match([(anomaly & spike, "CRITICAL"), (anomaly | spike, "HIGH")], "MEDIUM")
    return rows.select("site_id", "hour_ts", "load_mw", "price_eur_mwh", "z_score", "forecast_mw",
                       "abs_error_mw", kind.alias("alert_type"), sev.alias("severity"))


def active_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly alerts for anomalies, price spikes and large forecast errors."""
    return publish(active_alerts_frame(enriched_with_forecast(Tables(spark, base))), "active_alerts")


def kpi_alerts_frame(daily: DataFrame) -> DataFrame:
    ratio = safe_ratio(F.col("avg_abs_error_mw"), F.col("avg_load_mw"))
    rules = F.array(
        F.struct(F.lit("LOW_LOAD_FACTOR").alias("rule"), (F.col("load_factor") < 0.30).alias("hit"),
                 F.col("load_factor").cast("double").alias("value")),
        F.struct(F.lit("ANOMALY_BURST").alias("rule"), (F.col("anomalies") > 10).alias("hit"),
                 F.col("anomalies").cast("double").alias("value")),
        F.struct(F.lit("PRICE_SPIKE").alias("rule"), (F.col("peak_price_eur_mwh") > 300).alias("hit"),
                 F.col("peak_price_eur_mwh").cast("double").alias("value")),
        F.struct(F.lit("FORECAST_ERROR").alias("rule"), (ratio > 0.5).alias("hit"), ratio.alias("value")))
    x = daily.select("site_id", "date", F.explode(rules).alias("r"))
    return x.filter(F.coalesce(F.col("r.hit"), F.lit(False))).select("site_id", "date", "r.rule", "r.value")


def kpi_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert rows per site and day for low load factor, anomaly bursts, price spikes, forecasts."""
    return kpi_alerts_frame(gold_daily_frame(Tables(spark, base)))


def gold_measures_frame(daily: DataFrame, curtail: DataFrame, sites: DataFrame) -> DataFrame:
    region = sites.select("site_id", "region")
    d = daily.join(region, "site_id", "left")
    per_site_err = d.groupBy("region", "site_id").agg(F.avg("avg_abs_error_mw").alias("_err"))
    best = (per_site_err.filter(F.col("_err").isNotNull()).groupBy("region")
            .agg(F.min_by("site_id", F.struct("_err", "site_id")).alias("best_site")))
    gains = (curtail.groupBy("site_id").agg(F.sum("gain_eur").alias("_g")).join(region, "site_id", "left")
             .groupBy("region").agg(F.sum("_g").alias("gain_eur")))
    g = d.groupBy("region").agg(
        F.sum("energy_mwh").alias("total_mwh"), F.avg("avg_load_mw").alias("avg_load_mw"),
        F.max("peak_load_mw").alias("peak_load_mw"), F.sum("avg_baseline_mw").alias("_bsum"),
        F.sum("anomalies").alias("anomalies"), F.sum("hours").alias("_hours"),
        F.avg("avg_price_eur_mwh").alias("avg_price_eur_mwh"), F.max("peak_price_eur_mwh").alias("peak_price_eur_mwh"),
        F.avg("avg_abs_error_mw").alias("avg_error_mw"))
    gains = gains.withColumnRenamed("region", "_rg")
    best = best.withColumnRenamed("region", "_rb")
    g = g.join(gains, g["region"].eqNullSafe(gains["_rg"]), "left")
    g = g.join(best, g["region"].eqNullSafe(best["_rb"]), "left")
    gain = F.coalesce(F.col("gain_eur"), F.lit(0.0))
    return g.select(
        "region", "total_mwh", "avg_load_mw", "peak_load_mw",
        (safe_ratio(F.col("total_mwh"), F.col("_bsum") * 24) * 100 - 100).alias("vs_baseline_pct"),
        F.col("anomalies").cast("bigint"), (F.col("anomalies") * 100.0 / F.col("_hours")).cast("double").alias("anomaly_rate_pct"),
        gain.alias("gain_eur"), (gain * MONTHS_PER_YEAR).alias("gain_annual_eur"),
        "avg_price_eur_mwh", "peak_price_eur_mwh", "avg_error_mw", "best_site")


def gold_measures_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Headline reporting measures per region."""
    t = Tables(spark, base)
    ef = enriched_with_forecast(t)
    return gold_measures_frame(daily_frame(ef), curtailment_frame(ef, t.sites), t.sites)


def measures_cube_frame(daily: DataFrame, curtail: DataFrame, sites: DataFrame) -> DataFrame:
    """Reporting measures at every grouping of date, region and site type, in one pass over site-days.

    ``grouped_by`` names the columns of a row's grouping, which tells a group of NULLs from a column left out.
    """
    keys = ["date", "region", "site_type"]
    gains = curtail.groupBy("site_id", F.to_date("hour_ts").alias("date")).agg(F.sum("gain_eur").alias("gain"))
    days = daily.join(gains, ["site_id", "date"], "left").join(sites.select("site_id", "region", "site_type"), "site_id", "left")
    named = F.concat_ws(",", *[F.when(F.grouping(k) == 0, k) for k in keys])
    cube = days.cube(*keys).agg(
        named.alias("grouped_by"), F.count_distinct("site_id").alias("sites"), F.sum("energy_mwh").alias("total_mwh"),
        F.max("peak_load_mw").alias("peak_load_mw"), F.sum("avg_baseline_mw").alias("baseline"), F.sum("anomalies").alias("anomalies"),
        F.sum("hours").alias("hours"), F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain_eur"),
        F.avg("avg_price_eur_mwh").alias("avg_price_eur_mwh"), F.max("peak_price_eur_mwh").alias("peak_price_eur_mwh"))
    return cube.where("hours IS NOT NULL").select(
        "grouped_by", *keys, "sites", "total_mwh", "peak_load_mw", (safe_ratio(F.col("total_mwh"), F.col("baseline") * 24) * 100 - 100).alias("vs_baseline_pct"),
        "anomalies", (F.col("anomalies") * 100.0 / F.col("hours")).cast("double").alias("anomaly_rate_pct"), "gain_eur", "avg_price_eur_mwh", "peak_price_eur_mwh")


def reporting_measures_cube(spark: SparkSession, base: str) -> DataFrame:
    """Headline measures from single groups of date, region and site type up to the grand total; writes the cube."""
    t = Tables(spark, base)
    enriched = materialize(silver_enriched_frame(t), "silver_enriched")
    return publish(measures_cube_frame(daily_frame(enriched), curtailment_frame(enriched, t.sites), t.sites), "reporting_measures_cube")


def executive_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Rows feeding the executive dashboard, in long format ``(section, item, rank, value)``.

    Sections: six headline KPIs; the top three consumers and curtailment gains; energy by
    site type; load-factor bands (> 70 %, > 50 %, other) and anomaly bands (> 10, > 5,
    other) counted over site-days; daily load and price for the last seven days
    ``(as_of - 7 days, as_of]`` where ``as_of`` is the latest date.
    """
    from wattsight.operators.joins import attach_scalars
    t = Tables(spark, base)
    ef = enriched_with_forecast(t)
    daily = materialize(daily_frame(ef), "dashboard_daily")
    kpis = site_kpis_frame(daily, t.sites)
    curtail = curtailment_frame(ef, t.sites)
    def row(section, item, value, rank=None):
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"),
                        (F.lit(rank) if rank is not None else F.lit(None)).cast("int").alias("rank"),
                        value.cast("double").alias("value"))
    headline = daily.agg(
        F.sum("energy_mwh").alias("total_mwh"), F.avg("avg_load_mw").alias("avg_load_mw"),
        F.max("peak_load_mw").alias("peak_load_mw"), F.sum("anomalies").alias("anomalies"),
        F.avg("avg_price_eur_mwh").alias("avg_price"), F.avg("load_factor").alias("avg_load_factor"))
    head_rows = headline.select(F.explode(F.array(*[row("kpi", F.lit(c), F.col(c)) for c in headline.columns])).alias("r"))
    top_load = (kpis.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total_mwh"), "site_id")))
                .filter("rank <= 3").select(F.struct(F.lit("top_consumers").alias("section"), F.col("site_id").alias("item"),
                                                     F.col("rank").cast("int").alias("rank"), F.col("total_mwh").alias("value")).alias("r")))
    gains = curtail.groupBy("site_id").agg(F.sum("gain_eur").alias("g"))
    top_gain = (gains.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("g"), "site_id")))
                .filter("rank <= 3").select(F.struct(F.lit("top_gains").alias("section"), F.col("site_id").alias("item"),
                                                     F.col("rank").cast("int").alias("rank"), F.col("g").alias("value")).alias("r")))
    by_type = (kpis.groupBy("site_type").agg(F.sum("total_mwh").alias("v"))
               .select(row("energy_by_type", F.col("site_type"), F.col("v")).alias("r")))
    lf = F.col("load_factor") * 100
    lf_band = first_match([(lf > 70, "above_70"), (lf > 50, "50_to_70")], "below_50")
    lf_rows = (daily.groupBy(lf_band.alias("b")).count()
               .select(row("load_factor_band", F.col("b"), F.col("count")).alias("r")))
    an_band = first_match([(F.col("anomalies") > 10, "above_10"), (F.col("anomalies") > 5, "6_to_10")], "0_to_5")
    an_rows = (daily.groupBy(an_band.alias("b")).count()
               .select(row("anomaly_band", F.col("b"), F.col("count")).alias("r")))
    recent = attach_scalars(daily, daily.agg(F.max("date").alias("as_of")))
    recent = recent.filter((F.col("date") > F.date_sub(F.col("as_of"), 7)) & (F.col("date") <= F.col("as_of")))
    week = recent.groupBy("date").agg(F.sum("energy_mwh").alias("e"), F.avg("avg_price_eur_mwh").alias("p"))
    week_rows = week.select(F.explode(F.array(
        row("last_7_days_energy_mwh", F.col("date"), F.col("e")),
        row("last_7_days_price", F.col("date"), F.col("p")))).alias("r"))
    parts = [head_rows, top_load, top_gain, by_type, lf_rows, an_rows, week_rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.*")


# --------------------------------------------------------------------------- end-to-end job

def medallion_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the consumption job from landed files to gold, gating each layer on rows.

    Each layer is written as a table and the next layer reads it back by location, so the
    plans stay short and a lost executor only recomputes from the last written table. A
    layer is written only if the layer before it has rows; otherwise the run stops with
    ``FAILED`` for that layer and ``SKIPPED`` for the rest. A rerun
    replaces the tables.
    """
    import os
    from wattsight.plans.consumption import enrich_hourly
    from wattsight.plans.forecast import fit_and_score, usable_rows, LABEL, FEATURES
    from wattsight.plans.readings import ingest_landed, landing_audit, read_bronze
    from wattsight.session import run_dir
    t = Tables(spark, base)
    audit: list[tuple] = []
    state = {"failed": False}

    def step(name, build):
        if state["failed"]:
            audit.append((len(audit) + 1, name, 0, "SKIPPED"))
            return None
        stored = publish(build(), name)
        n = stored.count()
        audit.append((len(audit) + 1, name, n, "OK" if n > 0 else "FAILED"))
        if n == 0:
            state["failed"] = True
        return stored

    landing = run_dir(spark, "landing")
    bronze_dir, ledger_dir = os.path.join(landing, "bronze"), os.path.join(landing, "ledger")
    ingest_landed(t.site_loads, bronze_dir, ledger_dir)
    bronze = read_bronze(spark, bronze_dir, ledger_dir, t.site_loads.schema)
    step("landing_ingest", lambda: landing_audit(bronze))
    silver = step("silver_hourly", lambda: silver_hourly_frame(bronze, t.market_prices))
    enriched = step("silver_enriched", lambda: enrich_hourly(silver, t.maintenance_windows, t.weather_hourly, t.sites,
                                                             with_prev_baseline=True))
    with_fc = None
    if enriched is not None and not state["failed"]:
        rows = usable_rows(enriched).select("site_id", "hour_ts", LABEL, *[c for c in FEATURES if c != LABEL])
        scored, _ = fit_and_score(rows)
        preds = publish(scored.select("site_id", "hour_ts", "forecast_mw"), "load_forecast")
        with_fc = enriched.drop("baseline_prev_mw").join(preds, ["site_id", "hour_ts"], "left")
    daily = step("gold_daily", lambda: daily_frame(with_fc))
    step("site_kpis", lambda: site_kpis_frame(daily, t.sites))
    step("gold_by_type", lambda: gold_by_type_frame(with_fc))
    step("curtailment_opportunities", lambda: curtailment_frame(with_fc, t.sites))
    step("gold_monthly", lambda: gold_monthly_frame(daily))
    step("active_alerts", lambda: active_alerts_frame(with_fc))
    out = spark.createDataFrame(audit, "step int, table_name string, rows bigint, status string")
    return publish(out, "medallion_audit")
