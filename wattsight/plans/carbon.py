"""Carbon reporting: plant production -> emissions, carbon cost, shares and cap compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.rules import safe_ratio
from wattsight.sources.sinks import publish
from wattsight.sources.tables import Tables

# Sources counted as renewable; every other source is fossil.
RENEWABLE_SOURCES = ("solar", "wind", "hydro", "biogas")
ANNUAL_CAP_T = 5_000_000.0
ERROR_CODE = -999.0


def harmonize_frame(production: DataFrame) -> DataFrame:
    """Normalised source labels, production in kWh, invalid values and repeated rows dropped."""
    p = F.col("production")
    kwh = F.when(F.col("unit") == "MWh", p * 1000).otherwise(p)
    rows = production.filter(p.isNotNull() & (p != ERROR_CODE) & (p >= 0))
    return rows.select("production_date", "plant_id", F.lower(F.regexp_replace("source", r"^\s+|\s+$", "")).alias("source"),
                       kwh.alias("production_kwh"), "installed_capacity_kwh", "production_cost_eur",
                       "emission_factor_kgco2_kwh").distinct()


def category(source: F.Column) -> F.Column:
    return F.when(source.isin(*RENEWABLE_SOURCES), "renewable").otherwise("fossil")


def daily_co2_price(market_prices: DataFrame) -> DataFrame:
    return (market_prices.filter(F.col("market") == "EUA").distinct()
            .groupBy(F.to_date("price_ts").alias("production_date")).agg(F.avg("price_eur").alias("co2_price_eur_t")))


def emissions_frame(t: Tables) -> DataFrame:
    h = harmonize_frame(t.energy_production)
    e = h.join(daily_co2_price(t.market_prices), "production_date", "left")
    kg = F.col("production_kwh") * F.col("emission_factor_kgco2_kwh")
    return e.select("production_date", "plant_id", "source", category(F.col("source")).alias("category"),
                    "production_kwh", kg.alias("emission_kg"), (kg / 1000).alias("emission_t"), "co2_price_eur_t",
                    (kg / 1000 * F.col("co2_price_eur_t")).alias("carbon_cost_eur"))


def daily_emissions_frame(em: DataFrame) -> DataFrame:
    return em.groupBy("production_date", "category").agg(
        F.sum("production_kwh").alias("production_kwh"), F.sum("emission_t").alias("emission_t"),
        F.sum("carbon_cost_eur").alias("carbon_cost_eur"), F.count_distinct("plant_id").cast("bigint").alias("plants"),
        F.max("co2_price_eur_t").alias("co2_price_eur_t"))


def renewable_share_frame(h: DataFrame) -> DataFrame:
    g = h.groupBy(F.year("production_date").cast("int").alias("year"), F.month("production_date").cast("int").alias("month")).agg(
        F.sum("production_kwh").alias("total_kwh"),
        F.sum(F.when(F.col("source").isin(*RENEWABLE_SOURCES), F.col("production_kwh")).otherwise(0.0)).alias("renewable_kwh"))
    return g.select("year", "month", "total_kwh", "renewable_kwh",
                    F.round(safe_ratio(F.col("renewable_kwh"), F.col("total_kwh")) * 100, 2).alias("renewable_pct"))


def target_compliance_frame(em: DataFrame, annual_cap_t: float = ANNUAL_CAP_T) -> DataFrame:
    day = em.groupBy("production_date").agg(F.sum("emission_t").alias("day_t"))
    # One row per day; the year-to-date frame runs over each year's days.
    w = Window.partitionBy(F.year("production_date")).orderBy("production_date").rowsBetween(Window.unboundedPreceding, 0)
    day = day.withColumn("ytd_t", F.sum("day_t").over(w))
    gap = (F.col("ytd_t") / F.lit(annual_cap_t) - 1) * 100
    return day.select("production_date", "day_t", "ytd_t", gap.alias("gap_pct"), (gap <= 0).alias("compliant"))


def site_daily_consumption(t: Tables) -> DataFrame:
    from wattsight.plans.consumption import silver_hourly_frame
    h = silver_hourly_frame(t.site_loads, t.market_prices)
    return h.groupBy(F.to_date("hour_ts").alias("date")).agg(
        F.sum(F.col("load_mw") * 1000).alias("consumption_kwh"), F.count_distinct("site_id").cast("bigint").alias("sites"))


def supply_demand_frame(t: Tables) -> DataFrame:
    prod = harmonize_frame(t.energy_production).groupBy(F.col("production_date").alias("date")).agg(
        F.sum("production_kwh").alias("production_kwh"))
    j = prod.join(site_daily_consumption(t), "date", "full")
    return j.select("date", "production_kwh", "consumption_kwh", "sites",
                    safe_ratio(F.col("production_kwh"), F.col("consumption_kwh")).alias("ratio"))


def renewable_coverage_frame(t: Tables) -> DataFrame:
    sw = (harmonize_frame(t.energy_production).filter(F.col("source").isin("solar", "wind"))
          .groupBy(F.col("production_date").alias("date")).agg(F.sum("production_kwh").alias("solar_wind_kwh")))
    d = site_daily_consumption(t).select("date", F.col("consumption_kwh").alias("demand_kwh"))
    j = sw.join(d, "date", "inner")
    deficit = F.col("demand_kwh") - F.col("solar_wind_kwh")
    return j.select("date", "solar_wind_kwh", "demand_kwh",
                    (safe_ratio(F.col("solar_wind_kwh"), F.col("demand_kwh")) * 100).alias("coverage_pct"),
                    F.when(deficit > 0, deficit).otherwise(F.lit(0.0)).alias("deficit_kwh"))


# ---------------------------------------------------------------------------------------

def harmonize_production(spark: SparkSession, base: str) -> DataFrame:
    """Plant production with unified labels and units, invalid and repeated rows removed."""
    return harmonize_frame(Tables(spark, base).energy_production)


def carbon_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Emissions and carbon cost per plant and day; writes the emissions table."""
    return publish(emissions_frame(Tables(spark, base)), "carbon_emissions")


def daily_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Daily production, emissions and carbon cost per category."""
    return publish(daily_emissions_frame(emissions_frame(Tables(spark, base))), "daily_emissions")


def renewable_share(spark: SparkSession, base: str) -> DataFrame:
    """Renewable share of production per month."""
    return renewable_share_frame(harmonize_frame(Tables(spark, base).energy_production))


def target_compliance(spark: SparkSession, base: str, annual_cap_t: float = ANNUAL_CAP_T) -> DataFrame:
    """Year-to-date emissions against the yearly cap, per day."""
    return target_compliance_frame(emissions_frame(Tables(spark, base)), annual_cap_t)


def supply_demand_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Daily plant production against daily site consumption."""
    return supply_demand_frame(Tables(spark, base))


def renewable_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of site demand covered by solar and wind production."""
    return renewable_coverage_frame(Tables(spark, base))


def carbon_reporting_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the carbon report tables in order and write the run audit."""
    t = Tables(spark, base)
    audit = []

    def step(name, df, non_compliant=False):
        stored = publish(df, name)
        bad = stored.filter(~F.col("compliant")).count() if non_compliant else None
        audit.append((len(audit) + 1, name, stored.count(), bad))
        return stored

    h = step("harmonize_production", harmonize_frame(t.energy_production))
    em = h.join(daily_co2_price(t.market_prices), "production_date", "left")
    kg = F.col("production_kwh") * F.col("emission_factor_kgco2_kwh")
    em = em.select("production_date", "plant_id", "source", category(F.col("source")).alias("category"),
                   "production_kwh", kg.alias("emission_kg"), (kg / 1000).alias("emission_t"), "co2_price_eur_t",
                   (kg / 1000 * F.col("co2_price_eur_t")).alias("carbon_cost_eur"))
    em = step("carbon_emissions", em)
    step("daily_emissions", daily_emissions_frame(em))
    step("renewable_share", renewable_share_frame(h))
    step("target_compliance", target_compliance_frame(em), non_compliant=True)
    step("supply_demand_ratio", supply_demand_frame(t))
    out = spark.createDataFrame(audit, "step int, table_name string, rows bigint, non_compliant_days bigint")
    return publish(out, "carbon_reporting_audit")


def plant_performance_frame(harmonized: DataFrame) -> DataFrame:
    """Monthly production, capacity factor, availability, unit cost and emission intensity per plant."""
    kwh, cost = F.col("production_kwh"), F.col("production_cost_eur")
    month = F.trunc("production_date", "month")
    g = harmonized.groupBy("plant_id", "source", month.alias("month")).agg(
        F.sum(kwh).alias("production_kwh"), F.sum("installed_capacity_kwh").alias("_capacity"),
        F.count_distinct(F.when(kwh > 0, F.col("production_date"))).alias("productive_days"),
        F.sum(cost).alias("_cost"), F.sum(F.when(cost.isNotNull(), kwh / 1000)).alias("_costed_mwh"),
        F.sum(kwh * F.col("emission_factor_kgco2_kwh")).alias("_kg"))
    return g.select(
        "plant_id", "source", "month", "production_kwh",
        (F.try_divide("production_kwh", "_capacity") * 100).alias("capacity_factor_pct"), "productive_days",
        (F.col("productive_days") / F.dayofmonth(F.last_day("month")) * 100).alias("availability_pct"),
        F.try_divide("_cost", "_costed_mwh").alias("cost_eur_mwh"), F.try_divide("_kg", "production_kwh").alias("intensity_kg_kwh"))


def plant_performance(spark: SparkSession, base: str) -> DataFrame:
    """Monthly performance of each plant."""
    return plant_performance_frame(harmonize_frame(Tables(spark, base).energy_production))
