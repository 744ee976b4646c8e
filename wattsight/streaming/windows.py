"""Window statistics shared by the batch and streaming forms of the telemetry jobs.

Each job is split into a *partial* step (aggregate some events into mergeable partial
states per key and window) and a *merge* step (combine partial states). The batch form
is ``merge(partials(all events))``; the streaming form writes ``partials(new events)`` for
every micro-batch and merges them when read. Maxima merge by max, means as sums and
counts, so the streaming result equals the batch result whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsight.functions.times import bin_start
from wattsight.plans.telemetry import wind_status

TRAIL_SPAN_MIN = 30
TRAIL_SLIDE_MIN = 5


# --------------------------------------------------------------------------- wind minutes

def wind_minute_partials(wind: DataFrame) -> DataFrame:
    g = wind.groupBy(F.col("device_id").alias("turbine_id"), bin_start("event_ts", 1).alias("window_start")).agg(
        F.max("GeneratorTempC").alias("max_temp"), F.max("VibrationMmS").alias("max_vib"),
        F.sum("PowerOutputKW").alias("power_sum"), F.count("PowerOutputKW").alias("power_n"),
        F.count(F.lit(1)).alias("events"))
    return g


def wind_minute_merge(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("turbine_id", "window_start").agg(
        F.max("max_temp").alias("max_generator_temp_c"), F.max("max_vib").alias("max_vibration_mm_s"),
        F.sum("power_sum").alias("_ps"), F.sum("power_n").alias("_pn"), F.sum("events").alias("events"))
    return g.select("turbine_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                    "max_generator_temp_c", "max_vibration_mm_s",
                    F.try_divide(F.col("_ps"), F.when(F.col("_pn") > 0, F.col("_pn"))).alias("avg_power_kw"),
                    F.col("events").cast("bigint"))


# --------------------------------------------------------------------------- trailing windows

def wind_trailing_partials(wind: DataFrame) -> DataFrame:
    """Partial maxima per turbine and 5-minute slice; a 30-minute window is six slices."""
    return wind.groupBy(F.col("device_id").alias("turbine_id"), bin_start("event_ts", TRAIL_SLIDE_MIN).alias("slice_start")).agg(
        F.max("GeneratorTempC").alias("max_temp"), F.max("VibrationMmS").alias("max_vib"), F.count(F.lit(1)).alias("events"))


def wind_trailing_merge(partials: DataFrame) -> DataFrame:
    """Windows ``[start, start + 30 min)`` on every 5-minute boundary with an event."""
    k = TRAIL_SPAN_MIN // TRAIL_SLIDE_MIN
    offsets = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_k")
    s = partials.groupBy("turbine_id", "slice_start").agg(F.max("max_temp").alias("max_temp"),
                                                         F.max("max_vib").alias("max_vib"), F.sum("events").alias("events"))
    x = s.select("*", offsets).withColumn(
        "window_start", F.col("slice_start") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("_k") * TRAIL_SLIDE_MIN))
    g = x.groupBy("turbine_id", "window_start").agg(F.max("max_temp").alias("max_temp_c"),
                                                    F.max("max_vib").alias("max_vibration"), F.sum("events").alias("events"))
    return g.select("turbine_id", "window_start",
                    (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(TRAIL_SPAN_MIN))).alias("window_end"),
                    "max_temp_c", "max_vibration", F.col("events").cast("bigint"),
                    wind_status(F.col("max_temp_c"), F.col("max_vibration")).alias("status"))


# --------------------------------------------------------------------------- alerts

def alert_partials(wind: DataFrame, solar: DataFrame, biogas: DataFrame) -> DataFrame:
    """Partial states of the three alert rules: ``(rule, device_id, window_start, width, max, sum, n)``."""
    hot = wind.groupBy(F.lit("TURBINE_OVERHEAT").alias("rule"), F.col("device_id"), bin_start("event_ts", 1).alias("window_start")).agg(
        F.lit(1).alias("width_min"), F.max("GeneratorTempC").alias("v_max"), F.lit(None).cast("double").alias("v_sum"),
        F.lit(0).cast("bigint").alias("v_n"))
    sol = solar.groupBy(F.lit("SOLAR_LOW_OUTPUT").alias("rule"), F.lit(None).cast("string").alias("device_id"),
                        bin_start("event_ts", 2).alias("window_start")).agg(
        F.lit(2).alias("width_min"), F.lit(None).cast("double").alias("v_max"), F.sum("PowerOutputKW").alias("v_sum"),
        F.count("PowerOutputKW").alias("v_n"))
    acid = biogas.groupBy(F.lit("DIGESTER_ACID").alias("rule"), F.col("device_id"), bin_start("event_ts", 2).alias("window_start")).agg(
        F.lit(2).alias("width_min"), F.lit(None).cast("double").alias("v_max"), F.sum("pH").alias("v_sum"), F.count("pH").alias("v_n"))
    return hot.unionByName(sol).unionByName(acid)


def alert_merge(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("rule", "device_id", "window_start", "width_min").agg(
        F.max("v_max").alias("v_max"), F.sum("v_sum").alias("v_sum"), F.sum("v_n").alias("v_n"))
    rule = F.col("rule")
    value = (F.when(rule == "TURBINE_OVERHEAT", F.col("v_max"))
             .when(rule == "SOLAR_LOW_OUTPUT", F.when(F.col("v_n") > 0, F.col("v_sum")))
             .otherwise(F.try_divide(F.col("v_sum"), F.when(F.col("v_n") > 0, F.col("v_n").cast("double")))))
    g = g.withColumn("value", value)
    fires = (((rule == "TURBINE_OVERHEAT") & (F.col("value") > 95)) | ((rule == "SOLAR_LOW_OUTPUT") & (F.col("value") < 1000)) |
             ((rule == "DIGESTER_ACID") & (F.col("value") < 6.5)))
    return g.filter(F.coalesce(fires, F.lit(False))).select(
        "rule", "device_id", "window_start",
        (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("width_min"))).alias("window_end"), "value")


# --------------------------------------------------------------------------- drops

def drop_series(solar: DataFrame, biogas: DataFrame) -> DataFrame:
    """The measure series compared for drops: solar output under good sun, digester pH."""
    s = solar.filter((F.col("Irradiance") > 200) & F.col("PowerOutputKW").isNotNull()).select(
        F.lit("solar").alias("hub"), "device_id", "event_ts", F.col("PowerOutputKW").alias("value"))
    b = biogas.filter(F.col("pH").isNotNull()).select(F.lit("biogas").alias("hub"), "device_id", "event_ts",
                                                       F.col("pH").alias("value"))
    return s.unionByName(b)


def drop_readings(events: DataFrame) -> DataFrame:
    """The same series from events of all hubs in one table, for a stream."""
    hub = F.col("hub")
    value = F.when((hub == "solar") & (F.col("Irradiance") > 200), F.col("PowerOutputKW")).when(hub == "biogas", F.col("pH"))
    return events.withColumn("value", value).filter("value IS NOT NULL")


def with_drop(pairs: DataFrame) -> DataFrame:
    """Add ``drop``, the fall from ``previous_value`` to ``value``: percent of solar output, units of digester pH.

    NULL unless it is sudden: more than 30 % or 0.3.
    """
    prev, v, solar = F.col("previous_value"), F.col("value"), F.col("hub") == "solar"
    drop = F.when(solar, F.when(prev > 0, F.round((prev - v) / prev * 100, 1))).otherwise(F.round(prev - v, 3))
    return pairs.withColumn("drop", drop).withColumn("drop", F.when(F.col("drop") > F.when(solar, 30).otherwise(0.3), F.col("drop")))


def drops_from_series(series: DataFrame) -> DataFrame:
    """Each reading against the device's previous one (time order, ties by value)."""
    w = Window.partitionBy("hub", "device_id").orderBy("event_ts", "value")
    paired = with_drop(series.withColumn("previous_value", F.lag("value").over(w)))
    return paired.filter("drop IS NOT NULL").select("hub", "device_id", "event_ts", "previous_value", "value", "drop")


# --------------------------------------------------------------------------- utilisation

def utilization_partials(solar: DataFrame, biogas: DataFrame, register: DataFrame) -> DataFrame:
    """Output of registered devices per five-minute window, with their register values."""
    def of(hub: str, events: DataFrame) -> DataFrame:
        return events.where("PowerOutputKW IS NOT NULL").select(F.lit(hub).alias("hub"), "device_id", "event_ts", "PowerOutputKW")
    rated = register.where("rated_power_kw IS NOT NULL").select(
        "device_id", "rated_power_kw", F.year("commissioned_on").alias("commissioning_year"))
    return (of("solar", solar).unionByName(of("biogas", biogas)).join(rated, "device_id")
            .groupBy("hub", "device_id", "commissioning_year", "rated_power_kw", bin_start("event_ts", 5).alias("window_start"))
            .agg(F.sum("PowerOutputKW").alias("power_sum"), F.count(F.lit(1)).alias("power_n")))


def utilization_merge(partials: DataFrame) -> DataFrame:
    device = partials.groupBy("hub", "device_id", "commissioning_year", "rated_power_kw", "window_start").agg(
        (F.sum("power_sum") / F.sum("power_n")).alias("power_kw"))
    g = device.groupBy("hub", "commissioning_year", "window_start").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("power_kw").alias("power_kw"), F.sum("rated_power_kw").alias("rated_power_kw"))
    return g.withColumn("utilization_pct", F.col("power_kw") / F.col("rated_power_kw") * 100)
