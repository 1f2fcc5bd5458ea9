"""Tables that are replaced atomically without deleting anything.

Each write of table ``name`` under ``base`` lands in a fresh version folder
``<base>/<name>/v-<stamp>``; only after the data job has committed is a
one-line commit record (stamp and version path) written under
``<base>/<name>/_commits/``. Readers follow the newest commit record, so they
see either the previous complete version or the new complete version, never a
partial one. A run stopped mid-write leaves an uncommitted version folder that
no reader ever follows, and a restart simply writes a new version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_path(spark: SparkSession, base: str, name: str) -> str | None:
    """Path of the newest committed version of a table, or None if there is none."""
    try:
        commits = spark.read.text(f"{base}/{name}/_commits/*")
        latest = commits.agg(F.max("value").alias("v")).collect()[0]["v"]
    except AnalysisException:
        return None
    if latest is None:
        return None
    return latest.split("\t", 1)[1]


def read_committed(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = committed_path(spark, base, name)
    return None if path is None else spark.read.parquet(path)


def commit_version(spark: SparkSession, base: str, name: str, fill: Callable[[str], None]) -> str:
    """Let ``fill`` write the folder of a new version of ``name``, then commit it; return its path.

    Several tables in the folder are published together. If ``fill`` raises, nothing is."""
    stamp = _stamp()
    path = f"{base}/{name}/v-{stamp}"
    fill(path)
    record = spark.createDataFrame([(f"{stamp}\t{path}",)], "value string")
    record.coalesce(1).write.mode("errorifexists").text(f"{base}/{name}/_commits/{stamp}")
    return path


def commit(df: DataFrame, base: str, name: str, save: Callable[[DataFrameWriter, str], None]) -> str:
    """Save ``df`` as a new version of ``name`` and commit it; return the version's path."""
    return commit_version(df.sparkSession, base, name, lambda path: save(df.write.mode("errorifexists"), path))


def write_committed(df: DataFrame, base: str, name: str) -> DataFrame:
    """Write ``df`` as a new version of ``name`` and commit it; return the committed table."""
    return df.sparkSession.read.parquet(commit(df, base, name, lambda writer, path: writer.parquet(path)))
