"""File sinks and sources: JSON records, staging CSV and bulk-load text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records as JSON Lines, one file per partition.  NULL fields are
    written explicitly so a reader sees every field of every record."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """Read JSON records with a declared schema; a missing field reads as NULL.
    ``multiline`` reads files holding one JSON array each."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Staging CSV with a header row and no index column.  Text is written as
    is (leading and trailing spaces kept); '' is written quoted and NULL as an
    empty field."""
    (df.write.mode(mode).option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a staging CSV with a declared schema.  Spark's reader returns NULL
    for both empty fields and quoted '', so exact round trips go through Parquet."""
    return (spark.read.schema(schema).option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines as ``line``, as ``write_lines`` wrote them: only a newline ends a line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row of ``column``; nothing is quoted or trimmed."""
    df.select(column).write.mode(mode).text(path)
