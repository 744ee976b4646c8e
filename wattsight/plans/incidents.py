"""Grid incidents: summary, triage in a crisis, and the situation report per region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.rules import first_match
from wattsight.operators.joins import scalar_row
from wattsight.plans.telemetry import available_backup
from wattsight.sources.sinks import publish
from wattsight.sources.tables import Tables

SEVERITIES = ("critical", "high", "medium", "low")
# Most critical incidents of crisis levels 1 and 2.
LEVEL_LIMITS = (5, 10)


def latest_incidents(log: DataFrame) -> DataFrame:
    """Each incident in its latest state, with ``severity`` in lower case and ``open``."""
    state = log.groupBy("incident_id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "incident_id"]), "updated_at").alias("s"))
    severity = F.lower(F.regexp_replace("severity", r"^\s+|\s+$", ""))
    return state.select("incident_id", "s.*").withColumns({"severity": severity, "open": F.col("status") != "resolved"})


def severity_order() -> Column:
    """1 for the most severe; incidents of unknown severity come last."""
    return first_match([(F.col("severity") == s, i) for i, s in enumerate(SEVERITIES, 1)], len(SEVERITIES) + 1).cast("int")


def crisis_level(critical: Column) -> Column:
    return F.when(critical <= LEVEL_LIMITS[0], 1).when(critical <= LEVEL_LIMITS[1], 2).otherwise(3)


def incident_summary(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per severity, most severe first: unresolved ones, resolution rate and mean hours to resolve."""
    hours = (F.unix_seconds("resolved_at") - F.unix_seconds("occurred_at")) / 3600.0
    g = latest_incidents(Tables(spark, base).incidents).groupBy("severity").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("open").alias("unresolved"), F.avg(F.when(~F.col("open"), hours)).alias("mean_hours_to_resolve"))
    rate = F.round((F.col("incidents") - F.col("unresolved")) * 100.0 / F.col("incidents"), 2)
    return g.select(severity_order().alias("severity_order"), "severity", "incidents", "unresolved", rate.alias("resolution_rate_pct"),
                    "mean_hours_to_resolve").orderBy("severity_order", "severity")


def crisis_triage_frame(log: DataFrame) -> DataFrame:
    """Open incidents that the crisis level covers, the most severe and urgent first.

    Up to 5 open critical incidents make level 1, which keeps only these; up to 10 make level 2, which adds high ones;
    more make level 3, which keeps all.
    """
    pending = latest_incidents(log).where("open")
    critical = scalar_row(pending.agg(F.count_if(F.col("severity") == "critical").alias("n")))["n"]
    rows = pending.withColumns({"critical_incidents": F.lit(critical).cast("long"), "severity_order": severity_order()})
    rows = rows.withColumn("crisis_level", crisis_level(F.col("critical_incidents")))
    return (rows.where((F.col("severity_order") <= F.col("crisis_level")) | (F.col("crisis_level") == 3))
            .select("crisis_level", "critical_incidents", "severity_order", "severity", "priority", "incident_id", "substation_id",
                    "incident_type", "occurred_at", "capacity_lost_pct").orderBy("severity_order", "priority", "occurred_at", "incident_id"))


def crisis_triage(spark: SparkSession, base: str) -> DataFrame:
    """The crisis level and the incidents to handle at that level."""
    return crisis_triage_frame(Tables(spark, base).incidents)


def situation_frame(log: DataFrame, substations: DataFrame, meters: DataFrame, sites: DataFrame, backup: DataFrame) -> DataFrame:
    """Per region: open incidents, crisis level, what the affected substations supply, and batteries to back them up.

    Incidents, meters and batteries are counted per substation or region before they are joined, so none counts twice.
    """
    lost = F.when(~F.isnan("capacity_lost_pct"), F.col("capacity_lost_pct"))
    hit = latest_incidents(log).where("open").groupBy("substation_id").agg(
        F.count(F.lit(1)).alias("open_incidents"), F.count_if(F.col("severity") == "critical").alias("critical_incidents"),
        F.coalesce(F.max(lost), F.lit(0.0)).alias("lost_pct"))
    customers = meters.groupBy("substation_id").agg(F.count(F.lit(1)).alias("customers"))
    affected = F.col("open_incidents").isNotNull()
    regions = (substations.select("substation_id", "region", "capacity_kva").join(hit, "substation_id", "left").join(customers, "substation_id", "left")
               .groupBy("region").agg(
                   F.sum("open_incidents").alias("open_incidents"), F.sum("critical_incidents").alias("critical_incidents"),
                   F.count_if(affected).alias("affected_substations"), F.sum(F.when(affected, F.col("customers"))).alias("affected_customers"),
                   F.sum(F.col("capacity_kva") * F.col("lost_pct") / 100).alias("lost_kva")))
    batteries = backup.join(sites.select("site_id", "region"), "site_id").groupBy("region").agg(F.count(F.lit(1)).alias("backup_batteries"))
    report = regions.join(batteries, "region", "left").fillna(0)
    return report.select("region", "open_incidents", "critical_incidents", crisis_level(F.col("critical_incidents")).alias("crisis_level"),
                         "affected_substations", "affected_customers", "lost_kva", "backup_batteries")


def crisis_situation_report(spark: SparkSession, base: str) -> DataFrame:
    """Crisis report per region; replaces the report written before."""
    t = Tables(spark, base)
    return publish(situation_frame(t.incidents, t.substations, t.meters, t.sites, available_backup(spark, base)), "crisis_situation_report")
