"""What a site's energy cost, what it should curtail, and how late readings changed its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.plans.consumption import EXACT, clean_readings, hourly_prices, silver_enriched_frame, silver_hourly_frame
from wattsight.plans.gold import curtailment_frame
from wattsight.sources.sinks import materialize, publish
from wattsight.sources.tables import Tables
from wattsight.sources.telemetry import hub_events

QUARTER_US = 900_000_000
# Longest time in microseconds for which a battery's reading holds.
HELD_US = 600_000_000


def first_of_month(col: str) -> F.Column:
    return F.trunc(F.to_date(col), "month")


def site_energy_cost_frame(hourly: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly energy, cost and paid price per site from hourly loads; ``prices`` has one row per hour."""
    price = F.col("price_eur_mwh")
    g = hourly.groupBy("site_id", first_of_month("hour_ts").alias("month")).agg(
        F.sum("load_mw").alias("energy_mwh"),
        F.coalesce(F.sum(F.when(price.isNotNull(), F.col("load_mw"))), F.lit(0.0)).alias("priced_mwh"),
        F.coalesce(F.sum(F.col("load_mw") * price), F.lit(0.0)).alias("cost_eur"))
    market = prices.groupBy(first_of_month("hour_ts").alias("month")).agg(F.avg("price_avg").alias("market_price_eur_mwh"))
    return g.join(market, "month", "left").select(
        "site_id", "month", "energy_mwh", "priced_mwh", "cost_eur",
        F.try_divide("cost_eur", "priced_mwh").alias("paid_price_eur_mwh"), "market_price_eur_mwh")


def site_energy_cost(spark: SparkSession, base: str) -> DataFrame:
    """Monthly energy cost of each site at the day-ahead price, beside the market average."""
    t = Tables(spark, base)
    return site_energy_cost_frame(silver_hourly_frame(t.site_loads, t.market_prices), hourly_prices(t.market_prices))


def daily_energy_restatement_frame(site_loads: DataFrame) -> DataFrame:
    """Daily energy from the readings on time and from all readings.

    A reading is on time if it arrived within 24 hours of the end of its day. Readings are
    first summed per sensor, hour and landing file, from which both figures follow.
    """
    on_time = F.col("ingested_at") <= F.date_trunc("day", "reading_ts") + F.expr("INTERVAL 48 HOURS")
    exact = F.col("consumption_mw").cast(EXACT)
    parts = materialize(
        clean_readings(site_loads).groupBy("site_id", "hour_ts", "sensor_id", "source_file").agg(
            F.sum(exact).alias("all_sum"), F.count(F.lit(1)).alias("all_n"),
            F.sum(F.when(on_time, exact)).alias("early_sum"), F.count_if(on_time).alias("early_n")),
        "reading_parts")
    sensor = parts.groupBy("site_id", "hour_ts", "sensor_id").agg(
        *[F.sum(c).alias(c) for c in ("all_sum", "all_n", "early_sum", "early_n")])
    hourly = sensor.groupBy("site_id", "hour_ts").agg(
        *[F.sum(F.try_divide(f"{k}_sum", f"{k}_n").cast(EXACT)).alias(k) for k in ("all", "early")])
    day = F.to_date("hour_ts").alias("date")
    daily = hourly.groupBy("site_id", day).agg(
        F.sum("early").cast("double").alias("published_mwh"), F.count("early").alias("published_hours"),
        F.sum("all").cast("double").alias("final_mwh"), F.count("all").alias("final_hours"))
    late = (parts.where("early_n < all_n").select("site_id", day, "source_file").distinct()
            .groupBy("site_id", "date").agg(F.count(F.lit(1)).alias("late_files")))
    return (daily.join(late, ["site_id", "date"], "left").fillna(0, ["late_files"])
            .withColumn("restated", F.col("late_files") > 0))


def daily_energy_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Each site's daily energy as first published and after late files; writes the table."""
    return publish(daily_energy_restatement_frame(Tables(spark, base).site_loads), "daily_energy_restatement")


def curtailment_schedule_frame(opportunities: DataFrame, sites: DataFrame) -> DataFrame:
    """The most profitable hours of each site and day, as many as the site may curtail."""
    allowed = sites.select("site_id", F.floor("max_curtailment_hours").alias("_hours")).where("_hours >= 1")
    best = Window.partitionBy("site_id", F.to_date("hour_ts")).orderBy(F.desc("gain_eur"), "hour_ts")
    return (opportunities.where("gain_eur > 0").join(allowed, "site_id")
            .withColumn("gain_rank", F.row_number().over(best)).where(F.col("gain_rank") <= F.col("_hours"))
            .select("site_id", "hour_ts", "gain_rank", "potential_mw", "gain_eur", "signal"))


def curtailment_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Curtailment plan per flexible site and day; writes the schedule table."""
    t = Tables(spark, base)
    return publish(curtailment_schedule_frame(curtailment_frame(silver_enriched_frame(t), t.sites), t.sites), "curtailment_schedule")


def battery_settlement_frame(battery: DataFrame, prices: DataFrame) -> DataFrame:
    """Hourly energy and money of each battery, from its power readings and quarter-hour prices.

    A reading's power holds until the next one, for ten minutes at most; after a longer silence it carries no energy.
    The time is cut at quarter hours, each with its own price.
    """
    readings = battery.where("PowerMW IS NOT NULL").groupBy("device_id", F.unix_micros("event_ts").alias("start")).agg(F.avg("PowerMW").alias("mw"))
    until = F.lead("start").over(Window.partitionBy("device_id").orderBy("start"))
    held = readings.withColumn("end", until).where(F.col("end") - F.col("start") <= HELD_US)
    quarters = F.sequence(F.floor(F.col("start") / QUARTER_US), F.floor((F.col("end") - 1) / QUARTER_US))
    cut = held.withColumn("quarter", F.explode(quarters))
    share = F.least("end", (F.col("quarter") + 1) * QUARTER_US) - F.greatest("start", F.col("quarter") * QUARTER_US)
    cut = cut.withColumn("mwh", F.col("mw") * share / 3.6e9)
    day_ahead = (prices.where("market = 'DAY_AHEAD'").distinct()
                 .groupBy(F.floor(F.unix_micros("price_ts") / QUARTER_US).alias("quarter")).agg(F.avg("price_eur").alias("price")))
    priced = cut.join(day_ahead, "quarter", "left")
    charged, discharged = F.greatest(-F.col("mwh"), F.lit(0.0)), F.greatest(F.col("mwh"), F.lit(0.0))
    price = F.coalesce("price", F.lit(0.0))
    hour = F.date_trunc("hour", F.timestamp_micros(F.col("quarter") * QUARTER_US))
    hourly = priced.groupBy(F.col("device_id").alias("battery_id"), hour.alias("hour_ts")).agg(
        F.sum(charged).alias("charged_mwh"), F.sum(discharged).alias("discharged_mwh"),
        F.sum(charged * price).alias("cost_eur"), F.sum(discharged * price).alias("revenue_eur"))
    return hourly.withColumn("net_eur", F.col("revenue_eur") - F.col("cost_eur"))


def battery_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Charging and discharging of each battery settled at the day-ahead price; writes the settlement table."""
    t = Tables(spark, base)
    return publish(battery_settlement_frame(hub_events(t.device_events, "battery"), t.market_prices), "battery_settlement")
