"""CSV files with a header, as landed by upstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Text that stands for NULL, so that an empty text stays one.
NULL_TEXT = "\\N"

# Quotes are doubled inside quoted fields, which may hold line breaks and outer white space.
LAYOUT = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL_TEXT, "lineSep": "\n", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Rows of a written part. Parts whose texts hold line breaks can't be split when they are read.
PART_ROWS = 250_000


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any record of a CSV file, or of a folder of parts, goes over several lines.

    The first such record begins with a line that opens a quoted field and doesn't close it.
    Quotes within unquoted fields open nothing.
    """
    closed = F.regexp_replace(F.replace("value", F.lit('""'), F.lit("")), '(^|,)"[^"]*"', "$1")
    lines = spark.read.text(path, lineSep=LAYOUT["lineSep"])
    return bool(lines.agg(F.max(closed.rlike('(^|,)"'))).first()[0])


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file, or a folder of parts, with declared column types.

    A value that doesn't fit its type stops the job instead of turning into NULL. Files are split
    between tasks, however large, unless texts hold line breaks: then one task reads a file.
    """
    return (spark.read.options(**LAYOUT, multiLine=has_line_breaks(spark, path), mode="FAILFAST")
            .schema(schema).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV parts that ``read_csv`` reads back unchanged."""
    df.write.options(**LAYOUT, quoteAll=True, maxRecordsPerFile=PART_ROWS).csv(path)
