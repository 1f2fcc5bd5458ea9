"""The two modelled tables, derived lazily from a folder of landed tables.

``recalls`` is the cleaned fact (one row per raw row); ``recall_events`` is its
rollup on ``event_id``. Both are plans, not materialisations: a query that
needs three columns of recalls scans only the raw columns those depend on.
Use :mod:`recallspark.plans.publish` to write them once and serve many
queries from the written tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from recallspark.operators.cleaning import clean_recalls
from recallspark.operators.rollup import build_recall_events
from recallspark.sources.tables import read_pulls, read_recall_pages, read_recall_raw


def recall_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_recall_raw(spark, folder)


def recall_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_recall_pages(spark, folder)


def pulls(spark: SparkSession, folder: str) -> DataFrame:
    return read_pulls(spark, folder)


def recalls(spark: SparkSession, folder: str, landed: Column | None = None) -> DataFrame:
    """The cleaned recalls fact over every raw row, repeats kept, or over those
    that a condition on the landed text keeps (see :func:`landed_selection`)."""
    raw = read_recall_raw(spark, folder)
    return clean_recalls(raw if landed is None else raw.where(landed))


def recall_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event, rolled up from the cleaned recalls."""
    return build_recall_events(recalls(spark, folder))
