"""Meter fraud and grid losses: which meters under-report, which substations leak.

Meter statistics are per-meter aggregates of daily readings (one shuffle on ``meter_id``).
Peer groups (client type x month x weekend) are a handful of groups: their medians
are computed from per-value counts and broadcast back, instead of a window over a few
huge partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.rules import first_match, safe_ratio
from wattsight.operators.joins import attach_scalars
from wattsight.operators.isolation import fit_forest, flag_top_share, score_forest
from wattsight.operators.quality import valid_reading
from wattsight.operators.stats import approx_percentiles, exact_percentiles, selected_percentiles
from wattsight.sources.sinks import materialize, publish
from wattsight.sources.tables import Tables

PRICE_EUR_KWH = 0.15
QUARTER_DAYS = 90
YEAR_DAYS = 365
QUARTERS_PER_YEAR = 4
ISOLATION_MIN_READINGS = 30
ISOLATION_FEATURES = ["avg_consumption_kwh", "avg_deviation_pct", "avg_voltage", "avg_max_power_kw",
                      "avg_reactive_kvar", "stddev_consumption", "stddev_voltage", "zero_days"]


def meter_readings(t: Tables) -> DataFrame:
    """Distinct daily readings of registered meters, with the meter's attributes.

    One shuffle by meter serves the removal of copies, the join and later grouping by meter.
    """
    meters = t.meters.select("meter_id", "client_type", "substation_id", "contract_power_kva")
    return t.meter_days.repartition("meter_id").distinct().join(meters, "meter_id", "inner")


# --------------------------------------------------------------------------- profiles

def zero_meters(spark: SparkSession, base: str) -> DataFrame:
    """Meters whose quarter total is exactly zero, per client type, over all meters."""
    t = Tables(spark, base)
    c = F.col("consumption_kwh")
    per = t.meter_days.distinct().groupBy("meter_id").agg(F.count(c).alias("_n"), F.sum(c).alias("_s"))
    m = t.meters.select("meter_id", "client_type").join(per, "meter_id", "left")
    zero = (F.col("_n") > 0) & (F.col("_s") == 0)
    g = m.groupBy("client_type").agg(F.count(F.lit(1)).alias("total_meters"), F.count_if(zero).alias("zero_meters"))
    return g.select("client_type", F.col("total_meters").cast("bigint"), F.col("zero_meters").cast("bigint"),
                    F.round(F.col("zero_meters") * 100.0 / F.col("total_meters"), 2).alias("zero_pct"))


def _segment(t: Tables, approx: bool) -> DataFrame:
    r = meter_readings(t).filter(F.col("consumption_kwh") > 0).withColumn("month", F.month("reading_date").cast("int"))
    keys = ["client_type", "month"]
    ps = {"p10_kwh": 1000, "p50_kwh": 5000, "p90_kwh": 9000}
    pct = (approx_percentiles(r, keys, "consumption_kwh", ps) if approx
           else selected_percentiles(r, keys, "consumption_kwh", ps))
    g = r.groupBy(*keys).agg(F.count_distinct("meter_id").cast("bigint").alias("meters"),
                             F.avg("consumption_kwh").alias("avg_kwh"), F.stddev_samp("consumption_kwh").alias("stddev_kwh"))
    j = g.join(pct, keys)
    return j.select("client_type", "month", "meters", F.round("avg_kwh", 2).alias("avg_kwh"),
                    *[F.round(F.col(p).cast("double"), 2).alias(p) for p in ps], F.round("stddev_kwh", 2).alias("stddev_kwh"))


def segment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Consumption profile per client type and month with exact percentiles."""
    return _segment(Tables(spark, base), approx=False)


def segment_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """The same profile with approximate percentiles (rank error within 0.01 %)."""
    return _segment(Tables(spark, base), approx=True)


def suspect_shortlist(spark: SparkSession, base: str) -> DataFrame:
    """Meters far below their type's average or with unstable voltage, with a first flag."""
    r = meter_readings(Tables(spark, base))
    per = r.groupBy("meter_id", "client_type", "substation_id").agg(
        F.round(F.avg("consumption_kwh"), 2).alias("avg_daily_kwh"),
        F.round(F.stddev_samp("consumption_kwh"), 2).alias("stddev_daily_kwh"),
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.round(F.stddev_samp("voltage_avg_v"), 2).alias("stddev_voltage"))
    types = (per.filter(F.col("avg_daily_kwh") > 0).groupBy("client_type")
             .agg(F.round(F.avg("avg_daily_kwh"), 2).alias("type_avg_kwh")))
    j = per.join(F.broadcast(types), "client_type", "left")
    ratio = safe_ratio(F.col("avg_daily_kwh"), F.col("type_avg_kwh"))
    j = j.withColumn("_ratio", ratio)
    keep = (F.col("avg_daily_kwh") == 0) | (F.col("_ratio") < 0.40) | (F.col("stddev_voltage") > 5)
    flag = first_match([(F.col("avg_daily_kwh") == 0, "ZERO_CONSUMPTION"), (F.col("_ratio") < 0.20, "CRITICAL_LOW"),
                        (F.col("_ratio") < 0.40, "SUSPICIOUS_LOW")], "VOLTAGE_ANOMALY")
    return j.filter(F.coalesce(keep, F.lit(False))).select(
        "meter_id", "client_type", "substation_id", "avg_daily_kwh", "stddev_daily_kwh", "readings", "stddev_voltage",
        "type_avg_kwh", F.round(F.col("_ratio") * 100, 1).alias("pct_of_normal"), flag.alias("flag"))


def exact_mean(col: str, digits: int):
    """Rounded mean from a sum in decimals, so that it does not depend on the order of rows."""
    return F.round(F.sum(F.col(col).try_cast("decimal(20,6)")).cast("double") / F.nullif(F.count(col), F.lit(0)), digits)


def meter_profiles_frame(t: Tables) -> DataFrame:
    r = meter_readings(t).withColumn("month", F.month("reading_date")).withColumn(
        "weekend", F.dayofweek("reading_date").isin(1, 7))
    peers = ["client_type", "month", "weekend"]
    ref = exact_percentiles(r, peers, "consumption_kwh", {"ref_kwh": 5000})
    # Peer groups are client types x months x 2: a bounded handful of rows.
    r = r.join(F.broadcast(ref), peers, "left")
    c, ref_c = F.col("consumption_kwh"), F.col("ref_kwh")
    dev = F.when(ref_c > 0, F.round((c - ref_c) / ref_c * 100, 2))
    r = r.withColumn("deviation_pct", dev)
    g = r.groupBy("meter_id", "client_type", "substation_id", "contract_power_kva").agg(
        exact_mean("consumption_kwh", 2).alias("avg_consumption_kwh"), exact_mean("ref_kwh", 2).alias("avg_expected_kwh"),
        exact_mean("deviation_pct", 2).alias("avg_deviation_pct"), F.round(F.stddev_samp(c), 2).alias("stddev_consumption"),
        exact_mean("voltage_avg_v", 1).alias("avg_voltage"), F.round(F.stddev_samp("voltage_avg_v"), 2).alias("stddev_voltage"),
        exact_mean("max_power_kw", 2).alias("avg_max_power_kw"), exact_mean("reactive_power_kvar", 2).alias("avg_reactive_kvar"),
        F.count(F.lit(1)).cast("bigint").alias("readings"), F.count_if(c == 0).cast("bigint").alias("zero_days"))
    return g


def meter_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-meter statistics with the mean deviation from the peer-group median."""
    return materialize(meter_profiles_frame(Tables(spark, base)), "meter_profiles")


# --------------------------------------------------------------------------- model

def isolation_frame(profiles: DataFrame, n_trees: int = 100, sample_size: int = 256, seed: int = 42,
                    contamination: float = 0.01) -> DataFrame:
    feats = (profiles.filter(F.col("readings") > ISOLATION_MIN_READINGS)
             .select("meter_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ISOLATION_FEATURES]))
    nodes = fit_forest(feats, "meter_id", ISOLATION_FEATURES, n_trees, sample_size, seed)
    scores = materialize(score_forest(feats, nodes, "meter_id", ISOLATION_FEATURES, sample_size), "meter_scores")
    return flag_top_share(scores, contamination)


def isolation_scores(spark: SparkSession, base: str) -> DataFrame:
    """Isolation-forest score per meter with more than 30 readings; top 1 % flagged."""
    profiles = materialize(meter_profiles_frame(Tables(spark, base)), "meter_profiles")
    return isolation_frame(profiles)


def usage_clusters(spark: SparkSession, base: str, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means clusters of meters' standardised usage; each meter gets its cluster's
    expected daily consumption (the cluster mean)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    profiles = meter_profiles_frame(Tables(spark, base))
    cols = ["avg_consumption_kwh", "stddev_consumption", "avg_max_power_kw", "avg_reactive_kvar", "zero_days"]
    feats = profiles.select("meter_id", "client_type", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    feats = materialize(feats, "usage_features")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="_raw"),
                            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
                            KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed)])
    model = pipe.fit(feats)
    out = model.transform(feats).select("meter_id", "client_type", "avg_consumption_kwh", F.col("cluster").cast("int"))
    centre = out.groupBy("cluster").agg(F.avg("avg_consumption_kwh").alias("expected_kwh"),
                                        F.count(F.lit(1)).cast("bigint").alias("cluster_meters"))
    return out.join(F.broadcast(centre), "cluster").select(
        "meter_id", "client_type", "cluster", "avg_consumption_kwh", F.round("expected_kwh", 2).alias("expected_kwh"),
        "cluster_meters")


# --------------------------------------------------------------------------- classification

def latest_interventions(interventions: DataFrame) -> DataFrame:
    """Per meter: the latest intervention (ties to the larger id) and its result."""
    i = interventions.dropDuplicates(["intervention_id"])
    return i.groupBy("meter_id").agg(
        F.max_by(F.struct("intervention_date", "result"), F.struct("intervention_date", "intervention_id")).alias("_l")
    ).select("meter_id", F.col("_l.intervention_date").alias("last_intervention"), F.col("_l.result").alias("last_result"))


def classify_frame(profiles: DataFrame, flags: DataFrame | None, interventions: DataFrame) -> DataFrame:
    p = profiles
    if flags is not None:
        p = p.join(flags.select("meter_id", F.col("is_anomaly").alias("is_ml_anomaly")), "meter_id", "left")
    else:
        p = p.withColumn("is_ml_anomaly", F.lit(None).cast("boolean"))
    p = p.withColumn("is_ml_anomaly", F.coalesce(F.col("is_ml_anomaly"), F.lit(False)))
    dev, sv = F.col("avg_deviation_pct"), F.col("stddev_voltage")
    ftype = first_match([
        (F.col("zero_days") > 60, "ZERO_CONSUMPTION"), ((dev < -60) & (sv < 3), "FRAUD_ACTIVE"),
        ((dev < -40) & (sv < 3), "FRAUD_SUSPECTED"), (sv > 5, "METER_FAULTY"),
        (F.col("stddev_consumption") > 0.8 * F.col("avg_consumption_kwh"), "METER_ERRATIC"),
        (F.col("is_ml_anomaly"), "ML_ANOMALY")], "NORMAL")
    s = p.withColumn("fraud_type", ftype).filter(F.col("fraud_type") != "NORMAL")
    s = s.join(latest_interventions(interventions), "meter_id", "left")
    return s.select("meter_id", "client_type", "fraud_type", "avg_deviation_pct", "avg_consumption_kwh", "avg_expected_kwh",
                    "stddev_voltage", "is_ml_anomaly", "last_intervention", "last_result",
                    F.col("last_intervention").isNotNull().alias("already_investigated"))


def classify_fraud_frame(t: Tables) -> DataFrame:
    profiles = materialize(meter_profiles_frame(t), "meter_profiles")
    return classify_frame(profiles, isolation_frame(profiles), t.interventions)


def classify_fraud(spark: SparkSession, base: str) -> DataFrame:
    """Meters classified as likely fraud, bypass, faulty, erratic or model anomaly."""
    return materialize(classify_fraud_frame(Tables(spark, base)), "fraud_suspects")


TEAMS = {"FRAUD_ACTIVE": "ANTI_FRAUD_EQUIPPED", "ZERO_CONSUMPTION": "ANTI_FRAUD_FIELD", "FRAUD_SUSPECTED": "ANTI_FRAUD",
         "METER_FAULTY": "METER_TECHNICIAN", "METER_ERRATIC": "DIAGNOSTIC_TECHNICIAN", "ML_ANOMALY": "DEEP_INVESTIGATION"}
PRIORITY = {"FRAUD_ACTIVE": 1, "ZERO_CONSUMPTION": 2, "FRAUD_SUSPECTED": 3, "METER_FAULTY": 4}


def action_plan_frame(suspects: DataFrame) -> DataFrame:
    gap = F.col("avg_expected_kwh") - F.col("avg_consumption_kwh")
    g = suspects.groupBy("fraud_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("meters"), F.count_if("already_investigated").cast("bigint").alias("investigated"),
        F.round(F.avg("avg_deviation_pct"), 1).alias("avg_deviation_pct"), F.round(F.avg("avg_consumption_kwh"), 1).alias("avg_consumption_kwh"),
        F.round(F.avg("avg_expected_kwh"), 1).alias("avg_expected_kwh"),
        F.round(F.sum(gap * QUARTER_DAYS * PRICE_EUR_KWH), 0).alias("loss_q1_eur"),
        F.round(F.sum(gap * YEAR_DAYS * PRICE_EUR_KWH), 0).alias("loss_annual_eur"))
    team = first_match([(F.col("fraud_type") == k, v) for k, v in TEAMS.items()], None)
    prio = first_match([(F.col("fraud_type") == k, v) for k, v in PRIORITY.items()], 5)
    return g.select("fraud_type", "meters", "investigated", (F.col("meters") - F.col("investigated")).alias("to_investigate"),
                    "avg_deviation_pct", "avg_consumption_kwh", "avg_expected_kwh", "loss_q1_eur", "loss_annual_eur",
                    team.alias("team"), prio.cast("int").alias("priority"))


def fraud_action_plan(spark: SparkSession, base: str) -> DataFrame:
    """Per fraud type: meters, investigated or not, losses, team and priority."""
    return materialize(action_plan_frame(classify_fraud_frame(Tables(spark, base))), "fraud_action_plan")


# --------------------------------------------------------------------------- substations

def substation_losses_frame(t: Tables) -> DataFrame:
    d = t.substation_days.distinct()
    g = d.groupBy("substation_id").agg(
        F.round(F.avg("loss_pct"), 2).alias("avg_loss_pct"), F.round(F.max("loss_pct"), 2).alias("max_loss_pct"),
        F.round(F.avg("max_load_pct"), 1).alias("avg_load_pct"), F.round(F.max("max_load_pct"), 1).alias("max_load_pct"),
        F.round(F.avg("voltage_deviation_pct"), 2).alias("avg_voltage_dev"),
        F.round(F.avg("energy_injected_kwh"), 0).alias("avg_energy_injected"),
        F.round(F.sum("loss_kwh"), 0).alias("total_loss_kwh"), F.count(F.lit(1)).cast("bigint").alias("readings"))
    j = g.join(t.substations.select("substation_id", "region", "city", "capacity_kva", "install_year"), "substation_id", "inner")
    risk = first_match([(F.col("avg_loss_pct") > 15, "CRITICAL"), (F.col("avg_loss_pct") > 10, "HIGH"),
                        (F.col("avg_load_pct") > 90, "OVERLOADED")], "NORMAL")
    return j.select("substation_id", "region", "city", "capacity_kva", "install_year", "avg_loss_pct", "max_loss_pct",
                    "avg_load_pct", "max_load_pct", "avg_voltage_dev", "avg_energy_injected", "total_loss_kwh", "readings",
                    risk.alias("risk_level"),
                    F.round(F.col("total_loss_kwh") * QUARTERS_PER_YEAR * PRICE_EUR_KWH, 0).alias("annual_loss_eur"))


def substation_losses(spark: SparkSession, base: str) -> DataFrame:
    """Loss and load statistics, risk level and yearly loss cost per substation."""
    return materialize(substation_losses_frame(Tables(spark, base)), "substation_losses")


def worst_substations_frame(losses: DataFrame, n: int = 20) -> DataFrame:
    from pyspark.sql import Window
    ab = losses.filter(F.col("risk_level") != "NORMAL")
    top = ab.orderBy(F.desc("avg_loss_pct"), "substation_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("avg_loss_pct"), "substation_id")).cast("int").alias("rank"),
                      "substation_id", "region", "city", "avg_loss_pct", "max_load_pct", "total_loss_kwh",
                      "annual_loss_eur", "risk_level")


def worst_substations(spark: SparkSession, base: str) -> DataFrame:
    """The twenty abnormal substations with the highest mean loss."""
    return worst_substations_frame(substation_losses_frame(Tables(spark, base)))


def network_plan_frame(losses: DataFrame) -> DataFrame:
    ab = losses.filter(F.col("risk_level") != "NORMAL")
    action = first_match([(F.col("avg_loss_pct") > 15, "CABLE_AND_TRANSFORMER"), (F.col("avg_load_pct") > 90, "REINFORCE_LOAD")],
                         "STANDARD_INSPECTION")
    cost = (F.when(action == "CABLE_AND_TRANSFORMER", F.col("capacity_kva") * 50.0)
            .when(action == "REINFORCE_LOAD", F.col("capacity_kva") * 30.0).otherwise(F.lit(5000.0)))
    return ab.select("substation_id", "region", "city", "capacity_kva", "avg_loss_pct", "avg_load_pct", "annual_loss_eur",
                     "risk_level", action.alias("action"), cost.cast("double").alias("fix_cost_eur"))


def network_action_plan(spark: SparkSession, base: str) -> DataFrame:
    """Repair action and cost for each abnormal substation."""
    return materialize(network_plan_frame(substation_losses_frame(Tables(spark, base))), "network_action_plan")


def loss_summary_frame(plan: DataFrame, network: DataFrame) -> DataFrame:
    fraud = plan.filter(F.col("fraud_type") != "METER_FAULTY").agg(
        F.lit("FRAUD").alias("category"), F.coalesce(F.sum("to_investigate"), F.lit(0)).cast("bigint").alias("actions"),
        F.coalesce(F.sum("loss_annual_eur"), F.lit(0.0)).cast("double").alias("recovery_eur"))
    net = network.agg(F.lit("NETWORK").alias("category"), F.count(F.lit(1)).cast("bigint").alias("actions"),
                      F.coalesce(F.sum("annual_loss_eur"), F.lit(0.0)).cast("double").alias("recovery_eur"))
    faulty = plan.filter(F.col("fraud_type") == "METER_FAULTY").agg(
        F.lit("FAULTY_METERS").alias("category"), F.coalesce(F.sum("meters"), F.lit(0)).cast("bigint").alias("actions"),
        F.coalesce(F.sum("loss_annual_eur"), F.lit(0.0)).cast("double").alias("recovery_eur"))
    return fraud.unionByName(net).unionByName(faulty)


def loss_summary(spark: SparkSession, base: str) -> DataFrame:
    """Three disjoint lines: fraud, network losses and faulty meters."""
    t = Tables(spark, base)
    plan = action_plan_frame(classify_fraud_frame(t))
    net = network_plan_frame(substation_losses_frame(t))
    return materialize(loss_summary_frame(plan, net), "loss_summary")


def daily_meter_coverage_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters reporting per substation and day (HyperLogLog++)."""
    t = Tables(spark, base)
    r = t.meter_days.select("meter_id", "reading_date").join(t.meters.select("meter_id", "substation_id"), "meter_id", "inner")
    return r.groupBy("substation_id", "reading_date").agg(
        F.approx_count_distinct("meter_id", rsd).cast("bigint").alias("meters_reporting"))


def detection_check(spark: SparkSession, base: str) -> DataFrame:
    """Detected suspects against confirmed cases, per fraud type, with precision and recall.

    The data set carries no planted-fraud labels, so the confirmed cases are the meters
    whose field interventions found an anomaly (result ``anomaly_found``). Per fraud type:
    meters flagged, of which confirmed, and the precision. Confirmed cases have no type, so
    ``recall_pct`` is that of all types together and the same on every row.
    """
    t = Tables(spark, base)
    suspects = classify_fraud_frame(t)
    truth = (t.interventions.filter(F.col("result") == "anomaly_found").select("meter_id").distinct()
             .join(t.meters.select("meter_id"), "meter_id", "left_semi").withColumn("_true", F.lit(True)))
    s = suspects.select("meter_id", "fraud_type").join(truth, "meter_id", "left")
    total_true = truth.count()
    g = s.groupBy("fraud_type").agg(F.count(F.lit(1)).cast("bigint").alias("detected"),
                                    F.count_if(F.col("_true")).cast("bigint").alias("caught"))
    g = g.withColumn("confirmed", F.lit(total_true).cast("bigint"))
    g = attach_scalars(g, g.agg(F.sum("caught").alias("caught_by_any")))
    return g.select("fraud_type", "confirmed", "detected", "caught",
                    F.round(safe_ratio(F.col("caught") * 100.0, F.col("detected")), 2).alias("precision_pct"),
                    F.round(safe_ratio(F.col("caught_by_any") * 100.0, F.col("confirmed")), 2).alias("recall_pct"))


def fraud_detection_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the fraud job end to end, writing each gold table; one audit row per table."""
    t = Tables(spark, base)
    audit = []

    def step(name, df):
        stored = publish(df, name)
        audit.append((len(audit) + 1, name, stored.count()))
        return stored

    profiles = step("meter_profiles", meter_profiles_frame(t))
    scores = step("isolation_scores", isolation_frame(profiles))
    suspects = step("fraud_suspects", classify_frame(profiles, scores, t.interventions))
    plan = step("fraud_action_plan", action_plan_frame(suspects))
    losses = step("substation_losses", substation_losses_frame(t))
    net = step("network_action_plan", network_plan_frame(losses))
    step("loss_summary", loss_summary_frame(plan, net))
    out = spark.createDataFrame(audit, "step int, table_name string, rows bigint")
    return publish(out, "fraud_detection_audit")


def substation_energy_balance_frame(substation_days: DataFrame, meter_days: DataFrame, meters: DataFrame) -> DataFrame:
    """Monthly energy injected, delivered and metered per substation.

    Readings are partitioned by meter once, for de-duplication and for the join to the register.
    """
    days = substation_days.distinct().withColumn("month", F.trunc("reading_date", "month"))
    balance = days.groupBy("substation_id", "month").agg(
        F.sum("energy_injected_kwh").alias("injected_kwh"), F.sum("energy_delivered_kwh").alias("delivered_kwh"))
    readings = (meter_days.where(valid_reading("consumption_kwh", 0.0, None)).repartition("meter_id").distinct()
                .join(meters.select("meter_id", "substation_id"), "meter_id")
                .join(days.select("substation_id", "reading_date"), ["substation_id", "reading_date"], "left_semi"))
    metered = (readings.groupBy("substation_id", F.trunc("reading_date", "month").alias("month"), "meter_id")
               .agg(F.sum("consumption_kwh").alias("kwh"))
               .groupBy("substation_id", "month").agg(F.sum("kwh").alias("metered_kwh"), F.count(F.lit(1)).alias("meters")))
    joined = balance.join(metered, ["substation_id", "month"], "left").fillna(0, ["metered_kwh", "meters"])
    injected, delivered, billed = F.col("injected_kwh"), F.col("delivered_kwh"), F.col("metered_kwh")
    return joined.select("substation_id", "month", "injected_kwh", "delivered_kwh", "metered_kwh", "meters",
                         (injected - delivered).alias("line_loss_kwh"), (delivered - billed).alias("unmetered_kwh"),
                         (F.try_divide(injected - billed, injected) * 100).alias("unbilled_pct"))


def substation_energy_balance(spark: SparkSession, base: str) -> DataFrame:
    """Monthly energy balance per substation, to locate energy that nobody is billed for; writes the table."""
    t = Tables(spark, base)
    return publish(substation_energy_balance_frame(t.substation_days, t.meter_days, t.meters), "substation_energy_balance")
