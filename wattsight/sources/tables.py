"""Loading the utility's Parquet tables.

Each table is one Parquet dataset named ``<base>/<name>.parquet``. Readers stay lazy so that
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables of the energy data set, as landed by the utility.
TABLES = (
    "site_loads", "sites", "maintenance_windows", "market_prices", "weather_hourly",
    "meters", "meter_days", "substations", "substation_days", "interventions",
    "energy_production", "device_events", "device_specs", "past_alerts", "incidents",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the data set found under ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).site_loads`` reads ``base/site_loads.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        from wattsight.session import ensure_utc
        ensure_utc(spark)  # hour and day boundaries of every job are taken in UTC
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
