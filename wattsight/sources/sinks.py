"""Writing layer tables under the shared folder and reading them back by name."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattsight.session import shared_dir


def table_location(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "tables", run, name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` (replace or append); returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table and return a DataFrame reading it back.

    Reading back cuts the lineage: later steps start from the stored rows, and a lost
    executor re-reads files instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    location = path or table_location(spark, name)
    write_table(df, location)
    return spark.read.parquet(location)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the current version of table ``name``, which ``read_published`` finds.

    Every version has a folder of its own, and a small pointer is switched once the version is
    complete, so jobs that still read the version before are not disturbed.
    """
    spark = df.sparkSession
    location = table_location(spark, name)
    write_table(df, location)
    stream = _file_system(spark, _pointer(spark, name)).create(_path(spark, _pointer(spark, name)), True)
    stream.writeBytes(location)
    stream.close()
    return spark.read.parquet(location)


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a table stored by ``publish``."""
    return spark.read.parquet(spark.read.text(_pointer(spark, name)).first()[0])


def is_published(spark: SparkSession, name: str) -> bool:
    """Whether ``publish`` has stored a table of this name."""
    return _file_system(spark, _pointer(spark, name)).exists(_path(spark, _pointer(spark, name)))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match ``pattern``, by name."""
    return sorted(found.getPath().toString() for found in _file_system(spark, pattern).globStatus(_path(spark, pattern)) or [])


def _pointer(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), "tables", "current", f"{name}.txt")


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
