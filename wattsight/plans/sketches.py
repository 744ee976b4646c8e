"""Daily sketches of the meter fleet, from which any period's profile is merged without reading the readings again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.plans.fraud import meter_readings
from wattsight.sources.sinks import publish
from wattsight.sources.tables import Tables

# Sizes of the sketches: about 0.8 % error of a distinct count, 0.4 % of a percentile's rank.
HLL_BITS = 14
KLL_SIZE = 800


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Per client type and day, sketches of the meters that consumed and of their consumption, a few kB each."""
    return readings.where("consumption_kwh > 0 AND NOT isnan(consumption_kwh)").groupBy("client_type", "reading_date").agg(
        F.hll_sketch_agg("meter_id", HLL_BITS).alias("meters"), F.kll_sketch_agg_double("consumption_kwh", KLL_SIZE).alias("kwh"),
        F.count(F.lit(1)).alias("readings"), F.sum("consumption_kwh").alias("total_kwh"))


def period_profile(sketches: DataFrame, period: str) -> DataFrame:
    """Profile per client type and ``period`` (``week``, ``month``, ``quarter``), merged from daily sketches."""
    merged = sketches.groupBy("client_type", F.date_trunc(period, "reading_date").cast("date").alias("period_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meters"), F.kll_merge_agg_double("kwh").alias("kwh"),
        F.sum("readings").alias("readings"), (F.sum("total_kwh") / F.sum("readings")).alias("avg_kwh"))
    quantiles = [F.kll_sketch_get_quantile_double("kwh", F.lit(p / 100)).alias(f"p{p}_kwh") for p in (10, 50, 90)]
    return merged.select("client_type", "period_start", "meters", "readings", "avg_kwh", *quantiles)


def weekly_consumption_profile(spark: SparkSession, base: str) -> DataFrame:
    """Meters and consumption percentiles per client type and week; writes the daily sketches for other periods."""
    sketches = publish(daily_sketches(meter_readings(Tables(spark, base))), "meter_day_sketches")
    return period_profile(sketches, "week")
