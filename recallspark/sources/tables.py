"""Reading the landed tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan, so a
query that needs three columns of ``recall_raw`` reads only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECALL_RAW = "recall_raw"
RECALL_PAGES = "recall_pages"
PULLS = "pulls"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one landed table."""
    return spark.read.parquet(table_path(folder, name))


def read_recall_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw recall records of the base pull, one row per landed record."""
    return read_table(spark, folder, RECALL_RAW)


def read_recall_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed API responses of a refresh pull, one row per response."""
    return read_table(spark, folder, RECALL_PAGES)


def read_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows of finished pulls."""
    return read_table(spark, folder, PULLS)
