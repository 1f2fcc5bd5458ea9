"""Streaming jobs over a folder of landed tables: each streams one table of the
folder (a file, or a folder of part files) into a fresh output folder under the
shared checkpoint root and returns the maintained result once everything
available has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallspark.plans.workspace import new_run_dir
from recallspark.sources.tables import RECALL_PAGES, RECALL_RAW
from recallspark.streaming import jobs


def stream_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_ingest_pages(spark, f"{folder}/{RECALL_PAGES}.parquet", new_run_dir(spark, "stream_pages"))


def stream_event_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_event_rollup(spark, f"{folder}/{RECALL_RAW}.parquet", new_run_dir(spark, "stream_events"))


def stream_recall_counts_by_report_week(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_recall_counts_by_report_week(
        spark, f"{folder}/{RECALL_RAW}.parquet", new_run_dir(spark, "stream_weeks")
    )
