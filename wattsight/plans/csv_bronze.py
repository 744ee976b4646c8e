"""Bronze tables from a landing folder of CSV files, with a profile of every loaded column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattsight.sources.csv_files import read_csv
from wattsight.sources.sinks import list_files, publish


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and different values per column.

    Each column is counted by value on its own: a scan reads one column, and repeated values
    are combined before they are shuffled.
    """
    def of(column: str) -> DataFrame:
        values = table.groupBy(F.col(column).alias("value")).count()
        return values.agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values")).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
    return reduce(DataFrame.unionByName, [of(column) for column in table.columns])


def load_csv_folder(spark: SparkSession, folder: str, schemas: dict[str, StructType]) -> DataFrame:
    """Load every ``NAME.csv`` of ``folder`` into the table ``bronze_NAME``, replacing it; profiles the tables.

    ``schemas`` declares the columns by name; a CSV file without an entry is an error.
    """
    profiles = []
    for path in list_files(spark, f"{folder.rstrip('/')}/*.csv"):
        name = path.rsplit("/", 1)[-1].removesuffix(".csv")
        profiles.append(column_profile(publish(read_csv(spark, path, schemas[name]), f"bronze_{name}"), name))
    if not profiles:
        return spark.createDataFrame([], "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint")
    return reduce(DataFrame.unionByName, profiles)
