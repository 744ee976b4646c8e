"""Consumption job: raw site readings -> hourly silver -> enriched silver -> gold reports.

Layers
------
* **silver hourly** -- readings cleaned (repeated rows, invalid values, unparseable times)
  and resampled to one row per site and hour, with the hour's day-ahead price.
* **silver enriched** -- calendar fields, maintenance flag, 7-day baseline, rolling z-score
  anomaly, 24 h / 168 h lags, weather and site attributes.
* **gold** -- daily, per-site, per-type and monthly figures, curtailment opportunities,
  alerts and reporting measures (see :mod:`wattsight.plans.gold`).

Plan shape at scale: the only shuffle over raw readings is a hash partitioning on
``(site_id, hour_ts)``. Repeated readings share that key, so the whole-row de-duplication,
the per-sensor hourly mean and the per-site sum all run on that one partitioning. The hot
site is spread over its hours. Everything after that works on hourly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.times import day_of_week, hour_floor, parse_timestamp
from wattsight.operators.intervals import flag_intervals
from wattsight.operators.quality import valid_reading
from wattsight.operators.timeseries import HOUR, masked_mean, rolling_zscore, time_frame, value_at_offset
from wattsight.sources.sinks import publish
from wattsight.sources.tables import Tables

# Decimal type for order-independent sums of readings (values below 10^20, 18 decimals).
EXACT = "decimal(38,18)"

SILVER_HOURLY_COLUMNS = ["site_id", "hour_ts", "load_mw", "max_reading_mw", "min_reading_mw",
                         "readings", "price_eur_mwh", "max_price_eur_mwh"]


def hourly_prices(market_prices: DataFrame, market: str = "DAY_AHEAD") -> DataFrame:
    """Mean and maximum price per hour over distinct rows of one market."""
    rows = market_prices.filter(F.col("market") == market).distinct()
    return (rows.groupBy(hour_floor("price_ts").alias("hour_ts"))
            .agg(F.avg("price_eur").alias("price_avg"), F.max("price_eur").alias("price_max")))


def parsed_readings(site_loads: DataFrame) -> DataFrame:
    """Raw readings with ``reading_ts`` (NULL when no format parses) and ``hour_ts``."""
    ts = parse_timestamp("reading_time")
    return site_loads.withColumn("reading_ts", ts).withColumn("hour_ts", hour_floor("reading_ts"))


def site_hour_load(readings: DataFrame) -> DataFrame:
    """Per site and hour: per-sensor means summed over sensors, plus max, min and count.

    ``readings`` are cleaned, de-duplicated rows carrying ``hour_ts``. Sums run in
    decimals so that the load does not depend on the order in which partitions are
    combined: the result is the correctly rounded double of the exact sum of means, and a
    threshold such as ``load < 0.5 x baseline`` gives the same answer on every run.
    """
    exact = F.col("consumption_mw").cast(EXACT)
    per_sensor = (readings.groupBy("site_id", "hour_ts", "sensor_id")
                  .agg(F.sum(exact).alias("_s"), F.max("consumption_mw").alias("_mx"),
                       F.min("consumption_mw").alias("_mn"), F.count(F.lit(1)).alias("_n")))
    mean = (F.col("_s") / F.col("_n")).cast(EXACT)
    return (per_sensor.groupBy("site_id", "hour_ts")
            .agg(F.sum(mean).cast("double").alias("load_mw"), F.max("_mx").alias("max_reading_mw"),
                 F.min("_mn").alias("min_reading_mw"), F.sum("_n").alias("readings")))


def clean_readings(site_loads: DataFrame, hi: float | None = 10.0,
                   statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Valid, parsed, de-duplicated readings, hash-partitioned on ``(site_id, hour_ts)``.

    Row filters commute with whole-row de-duplication, so they run first (and reach the
    scan); the repartition then puts every copy of a reading, and every reading of a site
    hour, in the same task.
    """
    cond = valid_reading("consumption_mw", 0.0, hi)
    if statuses is not None:
        cond = cond & F.col("status").isin(*statuses)
    parsed = parsed_readings(site_loads.filter(cond)).filter(F.col("reading_ts").isNotNull())
    return parsed.repartition("site_id", "hour_ts").distinct()


def silver_hourly_frame(site_loads: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Clean readings resampled to one row per site and hour, with the hour's price."""
    hourly = site_hour_load(clean_readings(site_loads))
    prices = hourly_prices(market_prices)
    return (hourly.join(prices, "hour_ts", "left")
            .select("site_id", "hour_ts", "load_mw", "max_reading_mw", "min_reading_mw",
                    F.col("readings").cast("bigint").alias("readings"),
                    F.col("price_avg").alias("price_eur_mwh"),
                    F.col("price_max").alias("max_price_eur_mwh")))


def hourly_weather(weather_hourly: DataFrame) -> DataFrame:
    """Mean of the distinct observations per region and hour."""
    return (weather_hourly.distinct().groupBy("region", F.col("obs_time").alias("hour_ts"))
            .agg(*[F.avg(c).alias(c) for c in
                   ("temperature_c", "humidity_pct", "wind_speed_ms", "cloud_cover_pct")]))


def active_windows(maintenance_windows: DataFrame) -> DataFrame:
    return maintenance_windows.filter(F.col("status") != "cancelled")


def enrich_hourly(hourly: DataFrame, maintenance_windows: DataFrame, weather_hourly: DataFrame,
                  sites: DataFrame, with_prev_baseline: bool = False) -> DataFrame:
    """Calendar, maintenance, rolling baseline / z-score / lags, weather and site columns.

    All frames share ``partitionBy(site_id).orderBy(epoch seconds)``: one sort per site.
    """
    df = (hourly
          .withColumn("day_of_week", day_of_week("hour_ts"))
          .withColumn("hour_of_day", F.hour("hour_ts"))
          .withColumn("is_weekend", F.col("day_of_week").isin(1, 7)))
    df = flag_intervals(df, active_windows(maintenance_windows), "site_id", "hour_ts", "in_maintenance")
    week = time_frame("site_id", "hour_ts", -168 * HOUR, 0)
    load = F.col("load_mw")
    excluded = F.col("is_weekend") | F.col("in_maintenance")
    cols = [
        masked_mean(load, excluded, week).alias("baseline_7d_mw"),
        rolling_zscore(load, week).alias("z_score"),
        value_at_offset("load_mw", "site_id", "hour_ts", 24 * HOUR).alias("lag_24h_mw"),
        value_at_offset("load_mw", "site_id", "hour_ts", 168 * HOUR).alias("lag_168h_mw"),
    ]
    if with_prev_baseline:
        prev_week = time_frame("site_id", "hour_ts", -168 * HOUR, -HOUR)
        cols.append(masked_mean(load, excluded, prev_week).alias("baseline_prev_mw"))
    df = df.select("*", *cols)
    df = (df.withColumn("is_anomaly", F.abs("z_score") > 3)
          .withColumn("ratio_vs_baseline",
                      F.when(F.col("baseline_7d_mw") > 0, load / F.col("baseline_7d_mw")).otherwise(F.lit(0.0))))
    site_cols = sites.select("site_id", "site_type", "capacity_mw", "flexible", "region")
    df = df.join(site_cols, "site_id", "left")
    df = df.join(hourly_weather(weather_hourly), ["region", "hour_ts"], "left")
    out = SILVER_HOURLY_COLUMNS + [
        "day_of_week", "hour_of_day", "is_weekend", "in_maintenance", "baseline_7d_mw", "z_score",
        "is_anomaly", "lag_24h_mw", "lag_168h_mw", "ratio_vs_baseline", "temperature_c",
        "humidity_pct", "wind_speed_ms", "cloud_cover_pct", "site_type", "capacity_mw",
        "flexible", "region"]
    if with_prev_baseline:
        out.append("baseline_prev_mw")
    return df.select(*[F.col(c).cast("int").alias(c) if c in ("day_of_week", "hour_of_day") else F.col(c)
                       for c in out])


def silver_enriched_frame(t: Tables, with_prev_baseline: bool = False) -> DataFrame:
    hourly = silver_hourly_frame(t.site_loads, t.market_prices)
    return enrich_hourly(hourly, t.maintenance_windows, t.weather_hourly, t.sites, with_prev_baseline)


# ---------------------------------------------------------------------------------------
# Entry points taking (spark, base folder of the tables)
# ---------------------------------------------------------------------------------------

def silver_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly silver table: one row per site and hour with load, extremes and price."""
    t = Tables(spark, base)
    return publish(silver_hourly_frame(t.site_loads, t.market_prices), "silver_hourly")


def silver_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Enriched silver table: hourly load with calendar, baseline, anomaly, lags, weather."""
    return publish(silver_enriched_frame(Tables(spark, base)), "silver_enriched")


def bronze_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the raw readings before any cleaning."""
    from wattsight.operators.quality import quality_profile
    return quality_profile(Tables(spark, base).site_loads, ["sensor_id", "reading_time"], "consumption_mw")


def cleaning_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows kept and removed by each cleaning stage, from raw readings to hourly rows.

    The first four stage counts come from one pass over the raw rows grouped to distinct
    rows; the hourly count comes from the silver table.
    """
    from wattsight.operators.quality import row_copies, stage_report
    t = Tables(spark, base)
    raw = t.site_loads
    grouped = row_copies(raw)
    valid = valid_reading("consumption_mw", 0.0, 10.0)
    parsed = parse_timestamp("reading_time").isNotNull()
    counts = grouped.agg(
        F.sum("_copies").alias("raw"), F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(valid).alias("valid_value"), F.count_if(valid & parsed).alias("parsed_time"))
    hourly = silver_hourly_frame(raw, t.market_prices).agg(F.count(F.lit(1)).alias("hourly"))
    both = counts.withColumn("_j", F.lit(1)).join(hourly.withColumn("_j", F.lit(1)), "_j")
    long = both.select(F.explode(F.array(
        *[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("rows"))
          for i, name in enumerate(["raw", "deduplicated", "valid_value", "parsed_time", "hourly"])])).alias("s")
    ).select("s.*")
    return stage_report(long)
