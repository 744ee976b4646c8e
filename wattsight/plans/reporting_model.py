"""The reporting star schema: its tables, and a check of the relations between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.plans import gold
from wattsight.plans.readings import calendar_dimension
from wattsight.sources.sinks import materialize, publish
from wattsight.sources.tables import Tables


def check_relation(parent: DataFrame, child: DataFrame, keys: list[str]) -> tuple[int, int, int, int]:
    """Rows of both tables, keys held by several parent rows, and child rows without a parent."""
    held = parent.groupBy(*keys).count()
    rows, repeated = held.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 1)).first()
    return rows, child.count(), repeated, child.join(held, keys, "left_anti").count()


def reporting_model_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Build and replace the reporting tables, then check every relation on the stored tables."""
    t = Tables(spark, base)
    hourly = materialize(gold.enriched_with_forecast(t), "hourly_with_forecast")
    daily = publish(gold.daily_frame(hourly), "gold_daily")
    kpis = publish(gold.site_kpis_frame(daily, t.sites), "site_kpis")
    by_type = publish(gold.gold_by_type_frame(hourly), "gold_by_type")
    curtailment = publish(gold.curtailment_frame(hourly, t.sites), "curtailment_opportunities")
    alerts = publish(gold.active_alerts_frame(hourly), "active_alerts")
    calendar = publish(calendar_dimension(spark, base), "calendar_dimension")

    typed = daily.select("site_id", "date").join(t.sites.select("site_id", "site_type"), "site_id", "left")
    relations = [
        ("site_kpis", "gold_daily", kpis, daily, ["site_id"]),
        ("gold_daily", "curtailment_opportunities", daily, curtailment.withColumn("date", F.to_date("hour_ts")), ["site_id", "date"]),
        ("gold_by_type", "gold_daily", by_type, typed, ["date", "site_type"]),
        ("site_kpis", "active_alerts", kpis, alerts, ["site_id"]),
        ("calendar_dimension", "gold_daily", calendar, daily, ["date"]),
    ]
    rows = []
    for step, (parent, child, parent_rows, child_rows, keys) in enumerate(relations, start=1):
        figures = check_relation(parent_rows, child_rows, keys)
        rows.append((step, parent, child, *figures, "OK" if figures[2:] == (0, 0) else "BROKEN"))
    return spark.createDataFrame(rows, "step int, parent_table string, child_table string, parent_rows bigint, "
                                       "child_rows bigint, duplicate_keys bigint, orphan_rows bigint, status string")
