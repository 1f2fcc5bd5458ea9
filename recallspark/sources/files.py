"""File sinks and typed readers: Parquet tables, JSON reports and CSV folders.

Each write is a new committed version (see :mod:`recallspark.sources.committed`),
so the one before stays readable whatever happens to the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark.sources.committed import commit, write_committed


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it."""
    return write_committed(df, *path.rsplit("/", 1))


def write_json_report(report: DataFrame, path: str) -> str:
    """Write a (one-row) report as a JSON document, keeping NULL fields; return where it lies."""
    return commit(report.coalesce(1), *path.rsplit("/", 1), lambda writer, version: writer.option("ignoreNullFields", "false").json(version))


def read_json_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> str:
    """Headered CSV with ISO dates; fields holding commas, quotes or line breaks
    are quoted, white space is never trimmed and NULL is an empty field.
    Returns where the files lie."""
    return commit(df, *path.rsplit("/", 1), lambda writer, version: (
        writer
        .option("header", "true")
        .option("dateFormat", date_format)
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(version)
    ))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read a headered CSV folder with a declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("dateFormat", date_format)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Text columns with '' taken as NULL, for comparing CSV round trips."""
    return df.select(*[
        F.when(F.col(f.name) != F.lit(""), F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])
