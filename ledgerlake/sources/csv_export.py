"""Headered CSV export that reads back to the same text."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV. Spaces around values are kept; timestamps as 'YYYY-MM-DD HH:MM:SS'."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_TEXT).option("timestampFormat", TIMESTAMP_TEXT)
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV with every column as text, bound by header name."""
    df = _reader(spark).option("inferSchema", False).csv(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table that ``write_csv`` wrote; a value that is not of its column's type is an error."""
    return (_reader(spark).schema(schema).option("mode", "FAILFAST")
            .option("timestampNTZFormat", TIMESTAMP_TEXT).csv(path))


def _reader(spark: SparkSession) -> DataFrameReader:
    # Any null mark but the empty text keeps quoted empty texts apart from empty fields.
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("nullValue", "\0")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
