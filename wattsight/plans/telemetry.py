"""Wind, solar, biogas and battery monitoring jobs over parsed hub events (batch form).

Most reports look back over a span ending at ``as_of``, the latest event time of the hub:
the window is ``(as_of - span, as_of]``. ``as_of`` is one scalar aggregate evaluated on
the cluster; the window bound is then a literal filter that runs before any shuffle.
The streaming versions in :mod:`wattsight.streaming` share these expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.rules import first_match
from wattsight.functions.times import bin_start
from wattsight.operators.joins import scalar_row
from wattsight.operators.timeseries import exp_smooth_spread
from wattsight.operators.stats import arg_max, exact_percentiles, most_frequent
from wattsight.plans.devices import device_register_frame
from wattsight.sources.tables import Tables
from wattsight.sources.telemetry import anomaly_set, delivered_events, hub_events

# Hard limits of the telemetry reports.
GENERATOR_TEMP_MAX_C = 95.0
VIBRATION_MAX_MM_S = 8.0
H2S_MAX_PPM = 500.0
GOOD_SUN_W_M2 = 200.0
SOLAR_DERATE = 0.215


def events(spark: SparkSession, base: str, hub: str) -> DataFrame:
    return hub_events(Tables(spark, base).device_events, hub)


def latest_event(spark: SparkSession, base: str, hub: str):
    """Time of the latest event of ``hub``, None if it has none. Redeliveries cannot change it, so they stay in."""
    return scalar_row(delivered_events(Tables(spark, base).device_events, hub).agg(F.max("event_ts").alias("as_of")))["as_of"]


def recent_events(spark: SparkSession, base: str, hub: str, minutes: int) -> DataFrame:
    """Events of ``hub`` in ``(as_of - minutes, as_of]``, ``as_of`` the time of its latest event.

    The bounds reach the deliveries before redeliveries are removed, so only the span is shuffled.
    """
    as_of = latest_event(spark, base, hub)
    if as_of is None:
        return events(spark, base, hub).limit(0)
    hi = F.lit(as_of).cast("timestamp")
    lo = hi - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    delivered = delivered_events(Tables(spark, base).device_events, hub)
    return hub_events(delivered.filter((F.col("event_ts") > lo) & (F.col("event_ts") <= hi)), hub)


def anomalies_count(label: str | None = None) -> Column:
    cond = anomaly_set() if label is None else (F.col("Anomaly") == label)
    return F.count_if(cond)


# --------------------------------------------------------------------------- wind

def wind_recent_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean power and wind per turbine over the last 10 minutes, with its park."""
    w = recent_events(spark, base, "wind", 10)
    g = w.groupBy("device_id").agg(F.round(F.avg("PowerOutputKW"), 1).alias("avg_power_kw"),
                                   F.round(F.avg("WindSpeedMs"), 1).alias("avg_wind_ms"),
                                   F.count(F.lit(1)).alias("events"))
    park = most_frequent(w, ["device_id"], "ParkName", "park")
    return g.join(park, "device_id", "left").select(
        F.col("device_id").alias("turbine_id"), "park", "avg_power_kw", "avg_wind_ms", F.col("events").cast("bigint"))


def limit_exceedances(spark: SparkSession, base: str) -> DataFrame:
    """Readings over hard limits: generator temperature, vibration, hydrogen sulphide."""
    wind = recent_events(spark, base, "wind", 30)
    bio = recent_events(spark, base, "biogas", 60)
    def over(df, name, col, limit):
        return df.filter(F.col(col) > limit).select(
            F.lit(name).alias("limit_name"), "device_id", "event_ts", F.col(col).alias("value"),
            F.lit(float(limit)).alias("limit_value"))
    return (over(wind, "GENERATOR_TEMP", "GeneratorTempC", GENERATOR_TEMP_MAX_C)
            .unionByName(over(wind, "VIBRATION", "VibrationMmS", VIBRATION_MAX_MM_S))
            .unionByName(over(bio, "H2S", "H2SPpm", H2S_MAX_PPM)))


def wind_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per turbine and 5-minute bin: mean power over the cube of mean wind, usable wind only."""
    w = recent_events(spark, base, "wind", 30).filter(F.col("WindSpeedMs").between(4, 20))
    g = w.groupBy("device_id", bin_start("event_ts", 5).alias("bin_start")).agg(
        F.avg("PowerOutputKW").alias("avg_power_kw"), F.avg("WindSpeedMs").alias("avg_wind_ms"),
        F.count(F.lit(1)).alias("events"))
    eff = F.try_divide(F.col("avg_power_kw"), F.pow("avg_wind_ms", 3)) * 1000
    return g.select(F.col("device_id").alias("turbine_id"), "bin_start", "avg_power_kw", "avg_wind_ms",
                    eff.alias("efficiency_index"), F.col("events").cast("bigint"))


def wind_status(max_temp: Column, max_vib: Column) -> Column:
    return first_match([((max_temp > 95) | (max_vib > 8), "CRITICAL"),
                        ((max_temp > 85) | (max_vib > 6), "WARNING")], "NORMAL")


def wind_health(spark: SparkSession, base: str) -> DataFrame:
    """Health status per turbine over the last 30 minutes."""
    w = recent_events(spark, base, "wind", 30)
    g = w.groupBy("device_id").agg(F.max("GeneratorTempC").alias("max_temp_c"),
                                   F.max("VibrationMmS").alias("max_vibration"),
                                   F.avg("PowerOutputKW").alias("avg_power_kw"))
    status = wind_status(F.col("max_temp_c"), F.col("max_vibration"))
    order = F.when(status == "CRITICAL", 1).when(status == "WARNING", 2).otherwise(3)
    return g.select(F.col("device_id").alias("turbine_id"), "max_temp_c", "max_vibration", "avg_power_kw",
                    status.alias("status"), order.cast("int").alias("severity_order"))


def regular_wind_series(spark: SparkSession, base: str) -> DataFrame:
    """One-minute power series per turbine from its first to its last minute, gaps as NULL."""
    from wattsight.operators.timeseries import regular_series
    w = events(spark, base, "wind").withColumn("minute_ts", bin_start("event_ts", 1))
    slots = regular_series(w, "device_id", "event_ts", 60).withColumnRenamed("slot_ts", "minute_ts")
    per = w.groupBy("device_id", "minute_ts").agg(F.avg("PowerOutputKW").alias("avg_power_kw"),
                                                  F.count(F.lit(1)).alias("events"))
    out = slots.join(per, ["device_id", "minute_ts"], "left")
    return out.select(F.col("device_id").alias("turbine_id"), "minute_ts", "avg_power_kw",
                      F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))


# --------------------------------------------------------------------------- solar

def solar_zone_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per inverter and per zone over the last hour: power, efficiency, temperature, anomalies."""
    s = recent_events(spark, base, "solar", 60)
    zone = most_frequent(s, ["device_id"], "Zone", "_zone")
    s = s.join(zone, "device_id", "left").drop("Zone").withColumnRenamed("_zone", "zone")
    aggs = [F.avg("PowerOutputKW").alias("avg_power_kw"), F.avg("Efficiency").alias("avg_efficiency"),
            F.max("PanelTempC").alias("max_panel_temp_c"), anomalies_count().alias("anomalies"),
            F.count(F.lit(1)).alias("events")]
    per_inv = s.groupBy("zone", "device_id").agg(*aggs).withColumnRenamed("device_id", "inverter_id")
    per_zone = s.groupBy("zone").agg(*aggs).withColumn("inverter_id", F.lit(None).cast("string"))
    cols = ["zone", "inverter_id", "avg_power_kw", "avg_efficiency", "max_panel_temp_c", "anomalies", "events"]
    return per_inv.select(*cols).unionByName(per_zone.select(*cols)).select(
        *cols[:-2], F.col("anomalies").cast("bigint"), F.col("events").cast("bigint"))


def solar_performance_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Theoretical output and performance ratio of each solar event of the last 30 minutes."""
    s = recent_events(spark, base, "solar", 30)
    theo = F.col("Irradiance") * F.col("CapacityKW") / 1000 * SOLAR_DERATE
    p = F.col("PowerOutputKW")
    ratio = (F.when(theo.isNull() | p.isNull(), F.lit(None).cast("double"))
             .when(theo > 0, F.round(p / theo * 100, 1)).otherwise(F.lit(0.0)))
    return s.select(F.col("device_id").alias("inverter_id"), "event_ts", p.alias("power_kw"),
                    F.round(theo, 1).alias("theoretical_kw"), ratio.alias("performance_ratio"),
                    F.col("Anomaly").alias("anomaly"))


def solar_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute farm timeline for the last hour."""
    s = recent_events(spark, base, "solar", 60)
    return s.groupBy(bin_start("event_ts", 5).alias("bin_start")).agg(
        F.sum("PowerOutputKW").alias("total_power_kw"), anomalies_count().cast("bigint").alias("anomalies"),
        F.avg("Irradiance").alias("avg_irradiance"), F.count(F.lit(1)).cast("bigint").alias("events"))


def _good_sun(spark, base):
    s = recent_events(spark, base, "solar", 60)
    return s.filter((F.col("Irradiance") > GOOD_SUN_W_M2) & F.col("PowerOutputKW").isNotNull())


def solar_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Under good sun in the last hour: five weakest outputs and each inverter's peak."""
    s = _good_sun(spark, base)
    cols = [F.col("device_id").alias("inverter_id"), "event_ts", F.col("PowerOutputKW").alias("power_kw"),
            F.col("Irradiance").alias("irradiance"), F.col("Anomaly").alias("anomaly")]
    lowest = (s.orderBy("PowerOutputKW", "device_id", "event_ts").limit(5)
              .withColumn("rank", F.row_number().over(Window.orderBy("PowerOutputKW", "device_id", "event_ts")))
              .select(F.lit("LOWEST").alias("kind"), F.col("rank").cast("int"), *cols))
    peak = arg_max(s, ["device_id"], F.struct(F.col("PowerOutputKW"), -F.unix_micros("event_ts")),
                   ["event_ts", "PowerOutputKW", "Irradiance", "Anomaly"])
    peak = peak.select(F.lit("PEAK").alias("kind"), F.lit(1).alias("rank"), *cols)
    return lowest.unionByName(peak)


def solar_output_stability(spark: SparkSession, base: str) -> DataFrame:
    """Output percentiles per inverter under good sun over the last hour, and their spread."""
    s = _good_sun(spark, base)
    pct = exact_percentiles(s, ["device_id"], "PowerOutputKW", {"p10_kw": 1000, "p50_kw": 5000, "p90_kw": 9000})
    g = s.groupBy("device_id").agg(F.round(F.avg("PowerOutputKW"), 1).alias("avg_kw"),
                                   F.count(F.lit(1)).cast("bigint").alias("events"))
    out = pct.join(g, "device_id")
    return out.select(F.col("device_id").alias("inverter_id"), "p10_kw", "p50_kw", "p90_kw",
                      (F.col("p90_kw") - F.col("p10_kw")).alias("spread_kw"), "avg_kw", "events")


def solar_capacity_factor(spark: SparkSession, base: str) -> DataFrame:
    """Mean output over the last hour as a share of the inverter's rated capacity."""
    rated = delivered_events(Tables(spark, base).device_events, "solar").groupBy("device_id").agg(F.max("CapacityKW").alias("capacity_kw"))
    s = recent_events(spark, base, "solar", 60)
    g = s.groupBy("device_id").agg(F.avg("PowerOutputKW").alias("avg_power_kw")).join(rated, "device_id", "left")
    cf = F.round(F.try_divide(F.col("avg_power_kw"), F.when(F.col("capacity_kw") != 0, F.col("capacity_kw"))) * 100, 1)
    return g.select(F.col("device_id").alias("inverter_id"), "avg_power_kw", "capacity_kw", cf.alias("capacity_factor_pct"))


def solar_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk level per inverter over the last 30 minutes."""
    s = recent_events(spark, base, "solar", 30)
    g = s.groupBy("device_id").agg(
        anomalies_count("InverterFault").alias("faults"), anomalies_count().alias("anomalies"),
        F.max("PanelTempC").alias("max_panel_temp_c"), F.avg("Efficiency").alias("avg_efficiency"))
    risk = first_match([(F.col("faults") > 0, "CRITICAL"), (F.col("max_panel_temp_c") > 75, "HIGH_TEMPERATURE"),
                        (F.col("anomalies") > 3, "HIGH_ANOMALIES"), (F.col("avg_efficiency") < 12, "MEDIUM_EFFICIENCY")],
                       "NORMAL")
    return g.select(F.col("device_id").alias("inverter_id"), F.col("faults").cast("bigint"),
                    F.col("anomalies").cast("bigint"), "max_panel_temp_c", "avg_efficiency", risk.alias("risk"))


def solar_health(spark: SparkSession, base: str) -> DataFrame:
    """Health score and status per inverter over the last 30 minutes."""
    s = recent_events(spark, base, "solar", 30)
    zone = most_frequent(s, ["device_id"], "Zone", "zone")
    g = s.groupBy("device_id").agg(
        F.max("CapacityKW").alias("capacity_kw"), anomalies_count("InverterFault").alias("faults"),
        anomalies_count("PanelOverheat").alias("overheats"), anomalies_count().alias("anomalies"),
        F.avg("PowerOutputKW").alias("avg_power_kw"), F.avg("Efficiency").alias("avg_efficiency"))
    g = g.join(zone, "device_id", "left")
    cf = F.round(F.try_divide(F.col("avg_power_kw"), F.when(F.col("capacity_kw") != 0, F.col("capacity_kw"))) * 100, 1)
    g = g.withColumn("capacity_factor", cf)
    score = first_match([(F.col("faults") > 0, 0), (F.col("overheats") > 2, 25), (F.col("anomalies") > 5, 50),
                         (F.col("avg_efficiency") < 12, 60), (F.col("capacity_factor") < 30, 70),
                         (F.col("capacity_factor") < 50, 85)], 100)
    g = g.withColumn("score", score.cast("int"))
    sc = F.col("score")
    status = first_match([(sc == 0, "DOWN"), (sc <= 25, "CRITICAL"), (sc <= 50, "DEGRADED"),
                          (sc <= 70, "ATTENTION"), (sc <= 85, "WATCH")], "OPERATIONAL")
    return g.select(F.col("device_id").alias("inverter_id"), "zone", "capacity_kw", F.col("faults").cast("bigint"),
                    F.col("overheats").cast("bigint"), F.col("anomalies").cast("bigint"), "avg_power_kw",
                    "avg_efficiency", "capacity_factor", "score", status.alias("status"))


def anomaly_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly counts per hub, device and label over each hub's last hour."""
    parts = []
    for hub in ("solar", "biogas"):
        e = recent_events(spark, base, hub, 60)
        totals = e.groupBy("device_id").agg(F.count(F.lit(1)).alias("_all"))
        a = e.filter(anomaly_set()).groupBy("device_id", "Anomaly").agg(
            F.count(F.lit(1)).alias("anomalies"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
        a = a.join(totals, "device_id")
        parts.append(a.select(F.lit(hub).alias("hub"), "device_id", F.col("Anomaly").alias("anomaly"),
                              F.col("anomalies").cast("bigint"), "first_ts", "last_ts",
                              F.round(F.col("anomalies") * 100.0 / F.col("_all"), 2).alias("share_pct")))
    return parts[0].unionByName(parts[1])


def alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Every logged alert of inverters and digesters, open or resolved, and what their feeds show now.

    The latest anomaly of each device and label within its hub's last hour is added as ``PENDING``,
    until the log takes it up.
    """
    logged = Tables(spark, base).past_alerts.dropDuplicates(["alert_id"]).select(
        "device_id", "alert_type", "alert_at", F.when(F.col("resolved_at").isNull(), "OPEN").otherwise("RESOLVED").alias("status"),
        "resolved_at", "resolution")
    for hub in ("solar", "biogas"):
        pending = (recent_events(spark, base, hub, 60).filter(anomaly_set())
                   .groupBy("device_id", F.col("Anomaly").alias("alert_type")).agg(F.max("event_ts").alias("alert_at")))
        known = logged.select("device_id", "alert_type", "alert_at")
        logged = logged.unionByName(pending.join(known, known.columns, "left_anti").withColumn("status", F.lit("PENDING")), allowMissingColumns=True)
    return logged


# --------------------------------------------------------------------------- biogas

def biogas_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per digester and 5-minute bin over the last hour: methane, pH, power, anomalies."""
    b = recent_events(spark, base, "biogas", 60)
    g = b.groupBy("device_id", bin_start("event_ts", 5).alias("bin_start")).agg(
        F.avg("MethanePct").alias("avg_methane_pct"), F.avg("pH").alias("avg_ph"),
        F.avg("PowerOutputKW").alias("avg_power_kw"), anomalies_count().cast("bigint").alias("anomalies"),
        F.count(F.lit(1)).cast("bigint").alias("events"))
    return g.withColumnRenamed("device_id", "digester_id")


def biogas_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Each digester's worst hydrogen sulphide reading of the last hour, with the event."""
    b = recent_events(spark, base, "biogas", 60).filter(F.col("H2SPpm").isNotNull())
    top = arg_max(b, ["device_id"], F.struct(F.col("H2SPpm"), -F.unix_micros("event_ts")),
                  ["event_ts", "H2SPpm", "pH", "MethanePct", "DigesteurTempC", "Anomaly"])
    return top.select(F.col("device_id").alias("digester_id"), "event_ts", F.col("H2SPpm").alias("h2s_ppm"),
                      F.col("pH").alias("ph"), F.col("MethanePct").alias("methane_pct"),
                      F.col("DigesteurTempC").alias("temp_c"), F.col("Anomaly").alias("anomaly"))


def methane_stability(spark: SparkSession, base: str) -> DataFrame:
    """Methane percentiles per digester over the last hour, their mean and spread."""
    b = recent_events(spark, base, "biogas", 60).filter(F.col("MethanePct").isNotNull())
    ps = {"p05": 500, "p25": 2500, "p50": 5000, "p75": 7500, "p95": 9500}
    pct = exact_percentiles(b, ["device_id"], "MethanePct", ps)
    pct = pct.select("device_id", *[F.round(k, 1).alias(k) for k in ps])
    g = b.groupBy("device_id").agg(F.round(F.avg("MethanePct"), 1).alias("avg_pct"),
                                   F.count(F.lit(1)).cast("bigint").alias("events"))
    return pct.join(g, "device_id").select(F.col("device_id").alias("digester_id"), *ps.keys(), "avg_pct",
                                           (F.col("p95") - F.col("p05")).alias("spread"), "events")


def biogas_zones(spark: SparkSession, base: str) -> DataFrame:
    """Whether each recent digester reading lies in the safe operating zone, per measure."""
    b = recent_events(spark, base, "biogas", 10)
    f = lambda c: F.coalesce(c, F.lit(False))
    t = f(F.col("DigesteurTempC").between(35, 42))
    ph = f(F.col("pH").between(6.5, 7.8))
    h2s = f(F.col("H2SPpm") < 500)
    ch4 = f(F.col("MethanePct") > 50)
    return b.select(F.col("device_id").alias("digester_id"), "event_ts", t.alias("temp_ok"), ph.alias("ph_ok"),
                    h2s.alias("h2s_ok"), ch4.alias("methane_ok"), (t & ph & h2s & ch4).alias("all_ok"))


def biogas_risk(spark: SparkSession, base: str) -> DataFrame:
    """Red / orange / green risk per measure and a global decision per digester (15 min)."""
    b = recent_events(spark, base, "biogas", 15)
    g = b.groupBy("device_id").agg(F.avg("DigesteurTempC").alias("avg_temp_c"), F.min("pH").alias("min_ph"),
                                   F.max("H2SPpm").alias("max_h2s_ppm"), F.avg("MethanePct").alias("avg_methane_pct"))
    t, ph, h2s, ch4 = F.col("avg_temp_c"), F.col("min_ph"), F.col("max_h2s_ppm"), F.col("avg_methane_pct")
    temp_r = first_match([((t < 35) | (t > 42), "RED"), ((t < 36) | (t > 41), "ORANGE")], "GREEN")
    ph_r = first_match([(ph < 6.0, "RED"), (ph < 6.5, "ORANGE")], "GREEN")
    h2s_r = first_match([(h2s > 700, "RED"), (h2s > 500, "ORANGE")], "GREEN")
    ch4_r = first_match([(ch4 < 45, "RED"), (ch4 < 50, "ORANGE")], "GREEN")
    g = g.select("*", temp_r.alias("temp_risk"), ph_r.alias("ph_risk"), h2s_r.alias("h2s_risk"), ch4_r.alias("methane_risk"))
    risks = [F.col(c) for c in ("temp_risk", "ph_risk", "h2s_risk", "methane_risk")]
    stop = (risks[0] == "RED") | (risks[1] == "RED") | (risks[2] == "RED")
    watch = (risks[0] == "ORANGE") | (risks[1] == "ORANGE") | (risks[2] == "ORANGE") | (risks[3] != "GREEN")
    decision = first_match([(stop, "STOP"), (watch, "WATCH")], "NORMAL")
    return g.select(F.col("device_id").alias("digester_id"), "avg_temp_c", "min_ph", "max_h2s_ppm", "avg_methane_pct",
                    "temp_risk", "ph_risk", "h2s_risk", "methane_risk", decision.alias("decision"))


def biogas_health(spark: SparkSession, base: str) -> DataFrame:
    """Health score and status per digester over the last 30 minutes."""
    b = recent_events(spark, base, "biogas", 30)
    g = b.groupBy("device_id").agg(
        F.min("pH").alias("min_ph"), F.max("H2SPpm").alias("max_h2s_ppm"), F.min("DigesteurTempC").alias("min_temp_c"),
        F.avg("DigesteurTempC").alias("avg_temp_c"), F.avg("MethanePct").alias("avg_methane_pct"),
        anomalies_count().alias("anomalies"), anomalies_count("Acidification").alias("acidifications"),
        anomalies_count("H2SPeak").alias("h2s_peaks"))
    ph, h2s, tmin, tavg, ch4 = (F.col(c) for c in ("min_ph", "max_h2s_ppm", "min_temp_c", "avg_temp_c", "avg_methane_pct"))
    score = first_match([((ph < 6) | (h2s > 700), 0), ((ph < 6.5) | (h2s > 500) | (tmin < 33), 25),
                         (F.col("anomalies") > 5, 50), ((ch4 < 50) | (tavg < 36), 65), (ch4 < 55, 80)], 100)
    g = g.withColumn("score", score.cast("int"))
    sc = F.col("score")
    status = first_match([(sc == 0, "CRITICAL"), (sc <= 25, "DEGRADED"), (sc <= 50, "UNSTABLE"),
                          (sc <= 65, "SUBOPTIMAL"), (sc <= 80, "ACCEPTABLE")], "OPTIMAL")
    return g.select(F.col("device_id").alias("digester_id"), "min_ph", "max_h2s_ppm", "min_temp_c", "avg_temp_c",
                    "avg_methane_pct", F.col("anomalies").cast("bigint"), F.col("acidifications").cast("bigint"),
                    F.col("h2s_peaks").cast("bigint"), "score", status.alias("status"))


def biogas_capacity_factor(spark: SparkSession, base: str) -> DataFrame:
    """Mean output of each digester over the last hour as a share of its registered nominal power.

    The share is NULL for a digester without a usable entry in the register.
    """
    rated = device_register_frame(Tables(spark, base).device_specs).select("device_id", F.col("rated_power_kw").alias("nominal_power_kw"))
    g = recent_events(spark, base, "biogas", 60).groupBy("device_id").agg(
        F.avg("PowerOutputKW").alias("avg_power_kw"), F.count(F.lit(1)).cast("bigint").alias("events"))
    cf = F.round(F.try_divide(F.col("avg_power_kw"), F.col("nominal_power_kw")) * 100, 1)
    return g.join(rated, "device_id", "left").select(F.col("device_id").alias("digester_id"), "avg_power_kw", "nominal_power_kw",
                                                     cf.alias("capacity_factor_pct"), "events")


# --------------------------------------------------------------------------- all hubs

EXPECTED_PER_10_MIN = {"wind": 120, "solar": 120, "biogas": 120, "battery": 10}


def device_liveness(spark: SparkSession, base: str) -> DataFrame:
    """Every known device: last message, recent volume against the expected rate, silence."""
    parts = []
    for hub, expected in EXPECTED_PER_10_MIN.items():
        e = events(spark, base, hub)
        as_of = scalar_row(e.agg(F.max("event_ts").alias("a")))["a"]
        if as_of is None:
            continue
        hi = F.lit(as_of).cast("timestamp")
        lo = hi - F.expr("INTERVAL 10 MINUTES")
        recent = (F.col("event_ts") > lo) & (F.col("event_ts") <= hi)
        g = e.groupBy("device_id").agg(F.max("event_ts").alias("last_seen"), F.count_if(recent).alias("recent_events"))
        parts.append(g.select(F.lit(hub).alias("hub"), "device_id", "last_seen",
                              F.col("recent_events").cast("bigint"), F.lit(expected).cast("bigint").alias("expected_events"),
                              F.round(F.col("recent_events") * 100.0 / expected, 1).alias("volume_pct"),
                              (F.col("recent_events") == 0).alias("silent")))
    if not parts:
        return spark.createDataFrame([], "hub string, device_id string, last_seen timestamp, recent_events long, "
                                         "expected_events long, volume_pct double, silent boolean")
    return reduce(DataFrame.unionByName, parts)


def smoothed_output(spark: SparkSession, base: str) -> DataFrame:
    """Power of every turbine, inverter and digester, exponentially smoothed over all its readings."""
    power = [events(spark, base, hub).where("PowerOutputKW IS NOT NULL").groupBy(F.concat_ws("/", F.lit(hub), "device_id").alias("device"), "event_ts")
             .agg(F.avg("PowerOutputKW").alias("power_kw")) for hub in ("wind", "solar", "biogas")]
    return exp_smooth_spread(reduce(DataFrame.unionByName, power), "device", "event_ts", "power_kw", 0.1, "smoothed_kw")


def available_backup(spark: SparkSession, base: str) -> DataFrame:
    """Batteries whose latest state is ``available`` with more than half their charge."""
    b = events(spark, base, "battery")
    last = arg_max(b, ["device_id"], F.struct(F.col("event_ts"), F.col("SocPct")), ["SiteId", "event_ts", "SocPct", "Status"])
    return last.filter((F.col("Status") == "available") & (F.col("SocPct") > 50)).select(
        F.col("device_id").alias("battery_id"), F.col("SiteId").alias("site_id"),
        F.col("event_ts").alias("last_ts"), F.col("SocPct").alias("soc_pct"))


# --------------------------------------------------------------------------- batch forms of the stream jobs

def wind_minute_stats_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the one-minute turbine statistics; the stream gives the same rows."""
    from wattsight.streaming import windows as W
    return W.wind_minute_merge(W.wind_minute_partials(events(spark, base, "wind")))


def wind_trailing_status_batch(spark: SparkSession, base: str) -> DataFrame:
    from wattsight.streaming import windows as W
    return W.wind_trailing_merge(W.wind_trailing_partials(events(spark, base, "wind")))


def stream_alerts_batch(spark: SparkSession, base: str) -> DataFrame:
    from wattsight.streaming import windows as W
    return W.alert_merge(W.alert_partials(events(spark, base, "wind"), events(spark, base, "solar"),
                                          events(spark, base, "biogas")))


def sudden_drops_batch(spark: SparkSession, base: str) -> DataFrame:
    from wattsight.streaming import windows as W
    return W.drops_from_series(W.drop_series(events(spark, base, "solar"), events(spark, base, "biogas")))
